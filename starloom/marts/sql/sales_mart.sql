-- Every cleaned sales line once, with its customer's first and its product's current row.
-- uses: repaired_sales, gold_dim_customers, current_products
SELECT order_match AS order_number, customer_id, country, gender, marital_status, birthdate,
       p.product_match AS product_number, category, subcategory, product_line,
       ordered AS order_date, shipped AS shipping_date, due AS due_date, amount AS sales_amount,
       sls_quantity AS quantity, price
FROM repaired_sales AS s
LEFT JOIN current_products AS p ON p.product_match = s.product_match
LEFT JOIN (
    SELECT * FROM gold_dim_customers
    QUALIFY customer_key = min(customer_key) OVER (PARTITION BY customer_id)
) ON customer_id = customer_match
