-- Every sales line with real dates and a repaired amount and price.
-- uses: repaired_sales
SELECT sls_ord_num, sls_prd_key, sls_cust_id, ordered AS sls_order_dt, shipped AS sls_ship_dt,
       due AS sls_due_dt, amount AS sls_sales, sls_quantity, price AS sls_price
FROM repaired_sales
