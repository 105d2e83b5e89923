-- Each line with the product version in force on its order date, and its margin.
-- uses: repaired_sales, silver_products
SELECT sls_ord_num, sls_prd_key, ordered AS sls_order_dt, sls_quantity, amount AS sls_sales,
       prd_id, prd_start_dt, prd_cost, round(amount - sls_quantity * prd_cost, 2) AS margin
FROM (SELECT *, row_number() OVER () AS line FROM repaired_sales)
LEFT JOIN silver_products
    ON upper(rtrim(prd_key, ' ')) = product_match AND prd_start_dt <= ordered
QUALIFY 1 = row_number() OVER (
    PARTITION BY line ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC
)
