-- Every combination of a line, an order row and a seller row of the text tables that converts.
WITH cells AS (
    SELECT table_name,
        fields[list_position(names, 'order_id')] AS order_id,
        fields[list_position(names, 'order_item_id')] AS item,
        fields[list_position(names, 'order_status')] AS status,
        fields[list_position(names, 'seller_id')] AS seller_id,
        fields[list_position(names, 'seller_city')] AS city,
        fields[list_position(names, 'seller_state')] AS state,
        [trim(fields[list_position(names, name)], ' ')
            FOR name IN ['price', 'freight_value']] AS amounts,
        [trim(fields[list_position(names, name)], ' ')
            FOR name IN ['order_purchase_timestamp', 'order_delivered_customer_date']] AS times
    FROM text_reloads JOIN csv_fields USING (table_name, batch_no)
    WHERE line_no != 0
), sold AS (
    SELECT order_id, item, seller_id, try_cast(amounts[1] AS DECIMAL(12,2)) AS price,
        try_cast(amounts[2] AS DECIMAL(12,2)) AS freight_value
    FROM cells
    WHERE table_name = 'order_items' AND list_bool_and([
        x IS NULL OR regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
            AND try_cast(x AS DECIMAL(12,2)) IS NOT NULL
        FOR x IN amounts
    ])
), placed AS (
    SELECT order_id, status = 'delivered' AS is_delivered,
        date_sub('microsecond', try_cast(times[1] AS TIMESTAMP), try_cast(times[2] AS TIMESTAMP))
            AS span
    FROM cells
    WHERE table_name = 'orders' AND list_bool_and([
        x IS NULL OR length(x) = 19 AND try_cast(x AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM x
        FOR x IN times
    ])
), shops AS (
    SELECT seller_id, upper(city) AS city, state FROM cells WHERE table_name = 'sellers'
)
SELECT seller_id, city, state, order_id, item, price, freight_value, is_delivered, span
FROM sold JOIN placed USING (order_id) JOIN shops USING (seller_id)
