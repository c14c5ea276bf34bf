WITH entries AS (
    SELECT order_id, coalesce(price, 0) + coalesce(freight_value, 0) AS owed FROM stg_order_items
    UNION ALL BY NAME
    SELECT order_id, coalesce(payment_value, 0) AS given FROM stg_payments
)
SELECT order_id, coalesce(sum(owed), 0)::DECIMAL(22,2) AS due,
    coalesce(sum(given), 0)::DECIMAL(22,2) AS paid, (paid - due)::DECIMAL(22,2) AS difference,
    CASE WHEN count(given) = 0 THEN 'no_payment'
         WHEN count(owed) = 0 THEN 'no_items'
         WHEN difference > 0 THEN 'overpaid'
         WHEN difference < 0 THEN 'underpaid'
    END AS status
FROM entries
GROUP BY order_id
HAVING status IS NOT NULL
