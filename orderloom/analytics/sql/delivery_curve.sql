WITH placed AS (
    SELECT state, delivered_customer_at IS NOT NULL AS arrived,
        is_delivered IS TRUE AND NOT arrived AS lost_time,
        (coalesce(delivered_customer_at, max(purchased_at) OVER ())::DATE - purchased_at::DATE)::INT
            AS days
    FROM stg_orders LEFT JOIN stg_customers USING (customer_id)
    WHERE purchased_at IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), trips AS (
    FROM placed WHERE NOT lost_time
), steps AS (
    SELECT state, days,
        (
            SELECT count(*) FROM trips other
            WHERE other.state IS NOT DISTINCT FROM trips.state AND other.days >= trips.days
        ) AS waiting,
        count(*) AS delivered
    FROM trips
    WHERE arrived AND days >= 0
    GROUP BY state, days
)
SELECT *,
    1 - product(1 - delivered / waiting) OVER (PARTITION BY state ORDER BY days) AS delivered_share,
    (SELECT count(*) FROM placed WHERE lost_time AND state IS NOT DISTINCT FROM steps.state) AS undated
FROM steps
