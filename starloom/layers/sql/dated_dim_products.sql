-- Product versions with their categories and start dates, numbered without gaps.
-- uses: silver_products
SELECT row_number() OVER (
           ORDER BY product_number NULLS FIRST, start_date NULLS FIRST, product_id NULLS FIRST,
                    product_name NULLS FIRST, category_key NULLS FIRST, category NULLS FIRST,
                    subcategory NULLS FIRST, maintenance NULLS FIRST, cost, product_line
       ) AS product_key,
       *
FROM (
    SELECT prd_id, prd_key, prd_nm, cat_key, cat, subcat, maintenance, prd_cost, prd_line,
           prd_start_dt
    FROM silver_products
    LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_key, ' '))
) AS merged(product_id, product_number, product_name, category_key, category, subcategory,
            maintenance, cost, product_line, start_date)
