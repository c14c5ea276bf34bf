-- PageRank on the explicit links.
WITH RECURSIVE links AS (
    SELECT a.product_id AS giver, b.product_id AS taker, count(DISTINCT order_id) AS weight,
        weight / sum(weight) OVER (PARTITION BY giver) AS share
    FROM stg_order_items a JOIN stg_order_items b USING (order_id)
    WHERE giver != taker
    GROUP BY giver, taker
), scores AS (
    SELECT 0 AS step, giver AS product_id, count(*) AS neighbours, count(*) OVER () AS n,
        1 / n AS score
    FROM links
    GROUP BY giver
    UNION ALL
    SELECT step + 1, taker, count(*), n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON product_id = giver
    WHERE step < 20
    GROUP BY step, taker, n
)
SELECT product_id, neighbours, score FROM scores WHERE step = 20
