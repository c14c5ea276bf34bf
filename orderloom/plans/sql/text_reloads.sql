-- For each table, the batch and header of its last reload that the chain gets through.
WITH chain AS (
    SELECT batch_no, unnest(range(8)) AS step,
        unnest(['customers', 'order_items', 'payments', 'reviews', 'orders', 'products', 'sellers',
                'products_category']) AS table_name
    FROM (SELECT DISTINCT batch_no FROM csv_records)
), headers AS (
    SELECT DISTINCT ON (batch_no, table_name) batch_no, table_name, fields AS names
    FROM csv_fields
    WHERE line_no = 0
    ORDER BY record_id
), tried AS (
    SELECT chain.*, names,
        names IS NOT NULL AND NOT EXISTS (
            FROM csv_fields f
            WHERE f.batch_no = chain.batch_no AND f.table_name = chain.table_name AND line_no != 0
                AND (fields IS NULL OR len(fields) > len(names))
        ) AS sound
    FROM chain LEFT JOIN headers USING (batch_no, table_name)
), reached AS (
    SELECT * FROM tried QUALIFY bool_and(sound) OVER (PARTITION BY batch_no ORDER BY step)
)
SELECT DISTINCT ON (table_name) table_name, batch_no, names FROM reached ORDER BY batch_no DESC
