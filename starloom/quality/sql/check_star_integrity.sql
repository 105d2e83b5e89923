-- The verdict and the number of offending rows of each check of the star schema.
-- uses: gold_dim_customers, gold_dim_products, gold_fact_sales
SELECT check_no, title, if(result_rows = 0, 'pass', 'fail') AS status, result_rows
FROM (VALUES
    (24, 'customer keys not unique', (SELECT count(*) FROM (
        SELECT customer_key FROM gold_dim_customers GROUP BY 1 HAVING count(customer_key) <> 1))),
    (25, 'product keys not unique', (SELECT count(*) FROM (
        SELECT product_key FROM gold_dim_products GROUP BY 1 HAVING count(product_key) <> 1))),
    (26, 'facts with an unknown customer key', (SELECT count(customer_key)
        FROM gold_fact_sales ANTI JOIN gold_dim_customers USING (customer_key))),
    (27, 'facts with an unknown product key', (SELECT count(product_key)
        FROM gold_fact_sales ANTI JOIN gold_dim_products USING (product_key))),
    (28, 'customers with several rows', (SELECT count(*) FROM (
        SELECT customer_id FROM gold_dim_customers GROUP BY 1 HAVING count(*) > 1))),
    (29, 'customers without a country', (SELECT count(*) - count(country) FROM gold_dim_customers)),
    (30, 'products without a category', (SELECT count(*) - count(category) FROM gold_dim_products)),
    (31, 'facts without a customer', (SELECT count(*) - count(customer_key) FROM gold_fact_sales)),
    (32, 'facts without a product', (SELECT count(*) - count(product_key) FROM gold_fact_sales))
) AS checks(check_no, title, result_rows)
