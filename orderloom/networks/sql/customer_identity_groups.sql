-- The transitive closure of "shares a record with".
WITH RECURSIVE carried AS (
    SELECT DISTINCT customer_id, customer_unique_id AS buyer
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND buyer IS NOT NULL
), reach AS (
    SELECT buyer AS origin, buyer FROM carried
    UNION
    SELECT origin, other.buyer
    FROM reach JOIN carried USING (buyer) JOIN carried other USING (customer_id)
)
SELECT origin AS customer_unique_id, min(buyer) AS group_id, count(DISTINCT buyer) AS group_size,
    count(DISTINCT customer_id) AS group_records
FROM reach JOIN carried USING (buyer)
GROUP BY origin
