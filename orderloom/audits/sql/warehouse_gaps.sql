WITH sent AS (
    SELECT DISTINCT ON (table_name, key_id, key_no) *
    FROM delivered_rows
    WHERE NOT null_key
    ORDER BY batch_no DESC, place
), stored AS (
    SELECT DISTINCT ON (table_name, key_id, key_no) *
    FROM delivered_rows JOIN ingest_all_batches USING (table_name, batch_no)
    WHERE status = 'loaded'
    ORDER BY batch_no DESC, place
)
SELECT sent.table_name, sent.key_id, sent.key_no,
    if(stored.place IS NULL, 'missing', 'stale') AS gap, sent.batch_no
FROM sent
LEFT JOIN stored ON sent.table_name = stored.table_name AND sent.key_id = stored.key_id
    AND sent.key_no IS NOT DISTINCT FROM stored.key_no
WHERE sent.place IS DISTINCT FROM stored.place
