-- Half the summed differences in share, over every value of the batch or of any earlier one.
WITH amounts (table_name, column_name, batch_no, amount) AS (
    SELECT 'order_items', 'price', batch_no, price FROM raw_order_items
    UNION ALL SELECT 'order_items', 'freight_value', batch_no, freight_value FROM raw_order_items
    UNION ALL SELECT 'payments', 'payment_value', batch_no, payment_value FROM raw_payments
    UNION ALL SELECT 'products', 'product_weight_g', batch_no, product_weight_g FROM raw_products
), cells AS (
    SELECT table_name, column_name, batch_no,
        (sign(amount) * length(bin(floor(abs(amount))::BIGINT)))::VARCHAR AS value
    FROM amounts
    UNION ALL SELECT 'customers', 'customer_state', batch_no, customer_state FROM raw_customers
    UNION ALL SELECT 'orders', 'order_status', batch_no, order_status FROM raw_orders
    UNION ALL SELECT 'payments', 'payment_type', batch_no, payment_type FROM raw_payments
    UNION ALL SELECT 'payments', 'payment_installments', batch_no, payment_installments
        FROM raw_payments
    UNION ALL SELECT 'reviews', 'review_score', batch_no, review_score FROM raw_reviews
    UNION ALL SELECT 'products', 'product_category_name', batch_no, product_category_name
        FROM raw_products
    UNION ALL SELECT 'sellers', 'seller_state', batch_no, seller_state FROM raw_sellers
), compared AS (
    SELECT table_name, column_name, batch.batch_no,
        count(*) FILTER (cells.batch_no = batch.batch_no) AS here,
        count(*) FILTER (cells.batch_no < batch.batch_no) AS earlier,
        (sum(here) OVER whole)::BIGINT AS row_count,
        (sum(earlier) OVER whole)::BIGINT AS earlier_rows
    FROM (SELECT DISTINCT table_name, column_name, batch_no FROM cells) batch
    JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name, batch.batch_no, value
    WINDOW whole AS (PARTITION BY table_name, column_name, batch.batch_no)
)
SELECT table_name, column_name, batch_no, row_count, earlier_rows,
    sum(abs(here / row_count - earlier / nullif(earlier_rows, 0))) / 2 AS drift
FROM compared
GROUP BY ALL
