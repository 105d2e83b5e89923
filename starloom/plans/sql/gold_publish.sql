-- The columns, rows and distinct surrogate keys of the three published views.
-- uses: gold_dim_customers, gold_dim_products, gold_fact_sales
SELECT 'dim_customers' AS view_name,
       'customer_key,customer_id,customer_number,first_name,country,marital_status,gender,'
           || 'birthdate,create_date' AS column_names,
       count(*) AS view_rows, count(DISTINCT customer_key) AS customer_keys,
       NULL::BIGINT AS product_keys
FROM gold_dim_customers
UNION ALL
SELECT 'dim_products',
       'product_key,product_id,product_number,product_name,category_key,category,subcategory,'
           || 'maintenance,cost,product_line',
       count(*), NULL, count(DISTINCT product_key)
FROM gold_dim_products
UNION ALL
SELECT 'fact_sales',
       'order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,'
           || 'quantity,price',
       count(*), count(DISTINCT customer_key), count(DISTINCT product_key)
FROM gold_fact_sales
