-- The cleaned customers that have an id, with the load stamp.
-- uses: silver_customers
SELECT *, TIMESTAMP '2026-01-01' AS dwh_create_date FROM silver_customers WHERE cst_id IS NOT NULL
