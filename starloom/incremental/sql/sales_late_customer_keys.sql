-- Every cleaned line with its customer's stable key, and the batch that could first supply it.
-- uses: repaired_sales, customers_upsert
SELECT sls_ord_num, sls_prd_key, sls_cust_id, ordered AS sls_order_dt, shipped AS sls_ship_dt,
       due AS sls_due_dt, amount AS sls_sales, sls_quantity, price AS sls_price, customer_key,
       if(customer_match IS NULL OR cst_id IS NOT NULL, greatest(batch, first_batch), NULL)
           AS keyed_in
FROM (
    SELECT *, CASE WHEN ordered >= DATE '2025-07-01' THEN 3
                   WHEN ordered >= DATE '2025-01-01' THEN 2
                   ELSE 1 END AS batch
    FROM repaired_sales
)
LEFT JOIN customers_upsert ON cst_id = customer_match
