-- The readable order lines, typed.
SELECT record_id, fields[1] AS order_id, try_cast(fields[2] AS INT) AS order_item_id,
    fields[3] AS product_id, fields[4] AS seller_id,
    try_cast(trim(fields[5]) AS TIMESTAMP) AS shipping_limit_date,
    try_cast(fields[6] AS DECIMAL(12,2)) AS price,
    try_cast(fields[7] AS DECIMAL(12,2)) AS freight_value
FROM csv_verdicts
WHERE table_name = 'order_items' AND readable
