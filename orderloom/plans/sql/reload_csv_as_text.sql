-- The profile of each column of the text tables.
WITH stored_columns AS (
    SELECT table_name, batch_no, unnest(names) AS column_name,
        generate_subscripts(names, 1)::INT AS position
    FROM text_reloads
)
SELECT table_name, position, column_name, batch_no, count(record_id) AS row_count,
    count(record_id) - count(fields[position]) AS null_count,
    coalesce(sum(length(fields[position])), 0)::BIGINT AS char_count
FROM stored_columns LEFT JOIN (FROM csv_fields WHERE line_no != 0) USING (table_name, batch_no)
GROUP BY ALL
