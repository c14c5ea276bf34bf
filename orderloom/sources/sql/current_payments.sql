-- Each key's smallest row of its highest batch.
SELECT DISTINCT ON (order_id, payment_sequential) *
FROM raw_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
