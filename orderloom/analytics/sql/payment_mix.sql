SELECT date_trunc('month', purchased_at)::DATE AS purchase_month, payment_type,
    count(*) AS qty_payments, count(DISTINCT order_id) AS qty_orders,
    coalesce(sum(payment_value), 0)::DECIMAL(22,2) AS total_value,
    avg(payment_installments) AS avg_installments,
    total_value / nullif(sum(total_value) OVER (PARTITION BY purchase_month), 0) AS value_share
FROM stg_payments JOIN stg_orders USING (order_id)
WHERE purchased_at IS NOT NULL
GROUP BY purchase_month, payment_type
