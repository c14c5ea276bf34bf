-- At the stop, three tables lack the newest batch. Afterwards nothing shows that there was one.
SELECT table_name,
    coalesce(max(final_rows) FILTER (
        table_name NOT IN ('order_items', 'payments', 'reviews')
        OR batch_no < (SELECT max(batch_no) FROM delivered_rows)
    ), 0) AS rows_at_stop,
    coalesce(max(final_rows), 0) AS rows_after_restart,
    coalesce(max(final_rows), 0) AS rows_after_repeat
FROM table_columns LEFT JOIN ingest_all_batches USING (table_name)
GROUP BY table_name
