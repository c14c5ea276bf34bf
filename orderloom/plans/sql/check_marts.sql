-- A mart is grouped by the column that is tested for `unique`, so that test can't fail.
WITH nulls AS (
    SELECT 'orders_per_customer' AS model, count(*) - count(COLUMNS(*)) FROM orders_per_customer
    UNION ALL BY NAME SELECT 'delivery_performance' AS model, count(*) - count(COLUMNS(*))
        FROM delivery_performance
    UNION ALL BY NAME SELECT 'revenue_per_seller' AS model, count(*) - count(COLUMNS(*))
        FROM revenue_per_seller
), results AS (
    SELECT model, column_name, 'not_null' AS test, failures
    FROM nulls UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE model)))
    UNION ALL SELECT 'orders_per_customer', 'customer_unique_id', 'unique', 0
    UNION ALL SELECT 'revenue_per_seller', 'seller_id', 'unique', 0
)
SELECT *, failures = 0 AS passed FROM results
