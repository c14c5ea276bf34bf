-- Spellings of one city, and the commonest of them.
SELECT state, city, trim(regexp_replace(strip_accents(city), ' +', ' ', 'g'), ' ') AS folded,
    count(*) AS customers,
    first(city) OVER (PARTITION BY state, folded ORDER BY count(*) DESC, city) AS preferred_city
FROM stg_customers
WHERE city IS NOT NULL
GROUP BY state, city
QUALIFY count(*) OVER (PARTITION BY state, folded) > 1
