-- The readable order records, typed.
SELECT batch_no, fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_status,
    try_cast(trim(fields[4]) AS TIMESTAMP) AS order_purchase_timestamp,
    try_cast(trim(fields[5]) AS TIMESTAMP) AS order_approved_at,
    try_cast(trim(fields[6]) AS TIMESTAMP) AS order_delivered_carrier_date,
    try_cast(trim(fields[7]) AS TIMESTAMP) AS order_delivered_customer_date,
    try_cast(trim(fields[8]) AS TIMESTAMP) AS order_estimated_delivery_date
FROM csv_verdicts
WHERE table_name = 'orders' AND readable
