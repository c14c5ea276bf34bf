WITH placed AS (
    SELECT order_id, min(batch_no) AS order_batch FROM raw_orders GROUP BY ALL
), paid AS (
    SELECT order_id, min(batch_no) AS payment_batch
    FROM raw_payments
    WHERE payment_sequential IS NOT NULL
    GROUP BY ALL
)
SELECT order_id,
    CASE WHEN order_batch IS NULL THEN 'no_order'
         WHEN payment_batch IS NULL THEN 'no_payment'
         ELSE 'matched'
    END AS match_state,
    order_batch, payment_batch, order_status, count(payment_sequential) AS qty_payments,
    coalesce(sum(payment_value), 0)::DECIMAL(22,2) AS paid_total
FROM placed
FULL JOIN paid USING (order_id)
LEFT JOIN current_orders USING (order_id)
LEFT JOIN current_payments USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY ALL
