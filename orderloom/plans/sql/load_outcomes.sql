-- The strict load of the typed and of the CSV deliveries, one level of dependency after another.
WITH staged AS (
    SELECT 'typed' AS route, table_name, batch_no, key_id, key_no, parent_id,
        null_key OR long_state AS faulty
    FROM delivered_rows
    UNION ALL
    SELECT 'csv', table_name, batch_no, fields[1],
        CASE WHEN table_name IN ('order_items', 'payments') THEN try_cast(fields[2] AS INT) END,
        CASE WHEN table_name IN ('order_items', 'payments') THEN fields[1]
             WHEN table_name IN ('orders', 'reviews') THEN fields[2] END,
        reason IS NOT NULL
    FROM csv_verdicts
), slots AS (
    SELECT *, unnest((SELECT list(DISTINCT table_name) FROM table_columns)) AS table_name
    FROM (
        SELECT 'typed' AS route, batch_no FROM delivered_rows
        UNION SELECT 'csv', batch_no FROM csv_records
    )
), sound AS (
    SELECT *
    FROM slots ANTI JOIN (FROM staged WHERE faulty) USING (route, batch_no, table_name)
    WHERE route = 'typed' OR (batch_no, table_name) IN (SELECT batch_no, table_name FROM csv_records)
), loaded_roots AS (
    FROM sound WHERE table_name IN ('customers', 'products', 'sellers', 'products_category')
), loaded_orders AS (
    FROM sound s
    SEMI JOIN (FROM loaded_roots WHERE table_name = 'customers') USING (route, batch_no)
    WHERE table_name = 'orders' AND NOT EXISTS (
        FROM staged child ANTI JOIN (FROM staged NATURAL JOIN loaded_roots) parent
            ON parent.table_name = 'customers' AND parent.route = child.route
            AND parent.key_id = child.parent_id AND parent.batch_no <= child.batch_no
        WHERE child.route = s.route AND child.batch_no = s.batch_no
            AND child.table_name = s.table_name AND child.parent_id IS NOT NULL
    )
), attempted AS (
    SELECT route, batch_no, slots.table_name
    FROM slots LEFT JOIN (FROM loaded_roots UNION ALL FROM loaded_orders) done USING (route, batch_no)
    GROUP BY ALL
    HAVING list_has_all(list(done.table_name), CASE slots.table_name
        WHEN 'orders' THEN ['customers']
        WHEN 'order_items' THEN ['orders', 'products', 'sellers']
        WHEN 'payments' THEN ['orders']
        WHEN 'reviews' THEN ['orders']
        ELSE [] END)
), loaded_details AS (
    FROM sound s SEMI JOIN attempted USING (route, batch_no, table_name)
    WHERE table_name IN ('order_items', 'payments', 'reviews') AND NOT EXISTS (
        FROM staged child ANTI JOIN (FROM staged NATURAL JOIN loaded_orders) parent
            ON parent.route = child.route AND parent.key_id = child.parent_id
            AND parent.batch_no <= child.batch_no
        WHERE child.route = s.route AND child.batch_no = s.batch_no
            AND child.table_name = s.table_name AND child.parent_id IS NOT NULL
    )
), loaded AS (
    FROM loaded_roots UNION ALL FROM loaded_orders UNION ALL FROM loaded_details
), stored AS (
    FROM staged NATURAL JOIN loaded
)
SELECT s.*,
    CASE WHEN (route, batch_no, table_name) IN (FROM loaded) THEN 'loaded'
         WHEN (route, batch_no, table_name) IN (FROM attempted) THEN 'failed'
         ELSE 'skipped'
    END AS status,
    CASE WHEN (route, batch_no, table_name) IN (FROM loaded) THEN (
        SELECT count(*) FROM stored r
        WHERE r.route = s.route AND r.table_name = s.table_name AND r.batch_no = s.batch_no
    ) END AS staged_rows,
    (
        SELECT count(DISTINCT (key_id, key_no)) FROM stored r
        WHERE r.route = s.route AND r.table_name = s.table_name AND r.batch_no <= s.batch_no
    ) AS final_rows
FROM slots s
