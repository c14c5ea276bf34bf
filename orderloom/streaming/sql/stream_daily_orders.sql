WITH dated AS (
    SELECT order_id, order_purchase_timestamp::DATE AS purchase_date, batch_no
    FROM raw_orders
    WHERE order_id IS NOT NULL AND purchase_date IS NOT NULL
), arrivals AS (
    SELECT order_id, purchase_date, min(batch_no) AS arrival FROM dated GROUP BY ALL
)
SELECT purchase_date, count(*) AS qty_orders,
    count(*) FILTER (
        purchase_date < (SELECT max(d.purchase_date) FROM dated d WHERE d.batch_no < arrival)
    ) AS late_orders,
    max(arrival) AS complete_at_batch
FROM arrivals
GROUP BY purchase_date
