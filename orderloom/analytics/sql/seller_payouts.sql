-- All amounts are in cents until the end.
WITH claims AS (
    SELECT order_id, seller_id,
        (100 * sum(coalesce(price, 0) + coalesce(freight_value, 0)))::HUGEINT AS claim
    FROM stg_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY order_id, seller_id
    HAVING claim > 0
), receipts AS (
    SELECT order_id, (100 * coalesce(sum(payment_value), 0))::HUGEINT AS paid
    FROM stg_payments
    GROUP BY order_id
), parts AS (
    SELECT *, paid * claim // sum(claim) OVER (PARTITION BY order_id) AS part,
        row_number() OVER (PARTITION BY order_id ORDER BY claim DESC, seller_id) AS place
    FROM claims JOIN receipts USING (order_id)
), settled AS (
    SELECT seller_id, claim,
        part + if(place = 1, paid - sum(part) OVER (PARTITION BY order_id), 0) AS cents
    FROM parts
    UNION ALL
    SELECT NULL, 0, paid FROM receipts ANTI JOIN claims USING (order_id)
)
SELECT seller_id, count(*) AS qty_orders, (sum(claim)::BIGINT * 0.01)::DECIMAL(22,2) AS due,
    (sum(cents)::BIGINT * 0.01)::DECIMAL(22,2) AS payout
FROM settled
GROUP BY seller_id
