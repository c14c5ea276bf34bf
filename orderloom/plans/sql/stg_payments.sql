SELECT * EXCLUDE (batch_no) FROM current_payments
