-- The sendings that differ from the one before.
WITH changed AS (
    SELECT *
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (batch_no))) AS content FROM order_sendings)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY batch_no)
)
SELECT * EXCLUDE (batch_no, content), (row_number() OVER life)::INT AS version,
    batch_no AS valid_from_batch, lead(batch_no) OVER life AS valid_to_batch
FROM changed
WINDOW life AS (PARTITION BY order_id ORDER BY batch_no)
