-- The typed sales lines of the latest delivery.
-- uses: loadable_feed_lines
SELECT f[1] AS sls_ord_num, f[2] AS sls_prd_key, f[3] AS sls_cust_id,
       try_cast(f[4] AS INT) AS sls_order_dt, try_cast(f[5] AS INT) AS sls_ship_dt,
       try_cast(f[6] AS INT) AS sls_due_dt, try_cast(f[7] AS DOUBLE) AS sls_sales,
       try_cast(f[8] AS INT) AS sls_quantity, try_cast(f[9] AS DOUBLE) AS sls_price
FROM loadable_feed_lines
WHERE feed = 'crm_sales_details'
