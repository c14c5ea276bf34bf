-- What becomes of every delivered row if no batch is rejected.
WITH kept AS (
    SELECT table_name, batch_no, count(*) AS copies, min(place) AS smallest,
        lag(min(place)) OVER (PARTITION BY table_name, key_id, key_no ORDER BY batch_no) AS former
    FROM delivered_rows
    WHERE NOT null_key
    GROUP BY table_name, batch_no, key_id, key_no
), staged AS (
    SELECT table_name, batch_no, count(*) AS staged_rows, count(*) FILTER (null_key) AS null_key_rows
    FROM delivered_rows
    GROUP BY ALL
), effects AS (
    SELECT staged.*, coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
        count(smallest) - count(former) AS inserted,
        count(*) FILTER (former != smallest) AS updated,
        count(*) FILTER (former = smallest) AS unchanged
    FROM staged LEFT JOIN kept USING (table_name, batch_no)
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (PARTITION BY table_name ORDER BY batch_no))::BIGINT AS final_rows
FROM effects
