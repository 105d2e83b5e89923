-- Every cleaned sales line with the surrogate keys of its product and customer.
-- uses: repaired_sales, gold_dim_customers, current_products
SELECT sls_ord_num AS order_number, product_key, customer_key, ordered AS order_date,
       shipped AS shipping_date, due AS due_date, amount AS sales_amount,
       sls_quantity AS quantity, price
FROM repaired_sales
LEFT JOIN current_products USING (product_match)
LEFT JOIN gold_dim_customers ON customer_id = customer_match
