-- Keys that repeat within a batch.
SELECT table_name, batch_no, key_id, key_no, count(*) AS copies, count(DISTINCT place) AS variants
FROM delivered_rows
WHERE NOT null_key
GROUP BY ALL
HAVING count(*) > 1
