-- The cleaned amounts, quantities and prices that do not add up.
-- uses: repaired_sales
SELECT DISTINCT amount + 0 AS sls_sales, sls_quantity, price + 0 AS old_price
FROM repaired_sales
WHERE (amount > 0 AND sls_quantity > 0 AND price > 0 AND amount = sls_quantity * price) IS NOT TRUE
ORDER BY ALL NULLS FIRST
