-- The lines that the CSV load stores, joined with their stored order and seller.
WITH loaded AS (
    SELECT * FROM ingest_csv_deliveries WHERE status = 'loaded'
), stored_lines AS (
    SELECT DISTINCT ON (order_id, order_item_id) line.*
    FROM csv_read_order_items line
    JOIN csv_records USING (record_id)
    JOIN loaded USING (batch_no, table_name)
    ORDER BY batch_no DESC, product_id NULLS FIRST, seller_id NULLS FIRST,
        shipping_limit_date NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST
), stored_orders AS (
    SELECT DISTINCT ON (order_id) *
    FROM csv_orders
    WHERE batch_no IN (SELECT batch_no FROM loaded WHERE table_name = 'orders')
    ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
), stored_sellers AS (
    SELECT DISTINCT ON (fields[1]) fields[1] AS seller_id, upper(fields[3]) AS city,
        fields[4] AS state
    FROM csv_verdicts JOIN loaded USING (batch_no, table_name)
    WHERE table_name = 'sellers'
    ORDER BY batch_no DESC, try_cast(fields[2] AS INT) NULLS FIRST, fields[3] NULLS FIRST,
        fields[4] NULLS FIRST
)
SELECT seller_id, city, state, order_id, order_item_id::VARCHAR AS item, price, freight_value,
    order_status = 'delivered' AS is_delivered,
    date_sub('microsecond', order_purchase_timestamp, order_delivered_customer_date) AS span
FROM stored_lines JOIN stored_orders USING (order_id) JOIN stored_sellers USING (seller_id)
