-- Files and headers per delivery and table.
WITH expected AS (
    SELECT table_name, list(column_name ORDER BY position) AS names,
        unnest((SELECT list(DISTINCT batch_no) FROM csv_records)) AS batch_no
    FROM table_columns
    GROUP BY table_name
)
SELECT batch_no, table_name, count(DISTINCT file_id) AS files,
    count(*) FILTER (line_no != 0) AS data_records,
    count(*) FILTER (line_no = 0 AND fields IS DISTINCT FROM names) AS bad_headers,
    CASE WHEN files = 0 THEN 'missing'
         WHEN bad_headers > 0 OR NOT bool_or(line_no = 0) THEN 'bad_header'
         WHEN data_records = 0 THEN 'empty'
         ELSE 'ok'
    END AS status
FROM expected LEFT JOIN csv_fields USING (batch_no, table_name)
GROUP BY batch_no, table_name
