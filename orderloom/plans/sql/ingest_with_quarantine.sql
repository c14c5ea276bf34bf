-- Every row judged alone, parents first.
WITH good_customers AS (
    FROM delivered_rows WHERE table_name = 'customers' AND NOT null_key AND NOT long_state
), good_orders AS (
    FROM delivered_rows o
    WHERE table_name = 'orders' AND NOT null_key AND (parent_id IS NULL OR EXISTS (
        FROM good_customers c WHERE c.key_id = o.parent_id AND c.batch_no <= o.batch_no
    ))
), judged AS (
    SELECT *,
        CASE WHEN null_key THEN 'null_key'
             WHEN long_state THEN 'long_state'
             WHEN parent_id IS NOT NULL AND NOT EXISTS (
                 FROM (FROM good_customers UNION ALL FROM good_orders) p
                 WHERE p.table_name = if(r.table_name = 'orders', 'customers', 'orders')
                     AND p.key_id = r.parent_id AND p.batch_no <= r.batch_no
             ) THEN 'orphan'
        END AS fault
    FROM delivered_rows r
)
SELECT table_name, batch_no, count(*) FILTER (fault = 'null_key') AS null_key_rows,
    count(*) FILTER (fault = 'long_state') AS long_state_rows,
    count(*) FILTER (fault = 'orphan') AS orphan_rows,
    count(*) FILTER (fault IS NULL) AS accepted_rows,
    (
        SELECT count(DISTINCT (key_id, key_no)) FROM judged a
        WHERE a.fault IS NULL AND a.table_name = j.table_name AND a.batch_no <= j.batch_no
    ) AS final_rows
FROM judged j
GROUP BY table_name, batch_no
