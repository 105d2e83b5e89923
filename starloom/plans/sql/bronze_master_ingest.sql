-- The typed lines of the five master feeds of the latest delivery.
-- uses: loadable_feed_lines
SELECT feed AS table_name, try_cast(f[1] AS BIGINT) AS cst_id, f[2] AS cst_key,
       f[3] AS cst_firstname, f[4] AS cst_lastname, f[5] AS cst_material_status, f[6] AS cst_gndr,
       try_cast(f[7] AS DATE) AS cst_create_date
FROM loadable_feed_lines WHERE feed = 'crm_cust_info'
UNION ALL BY NAME
SELECT feed AS table_name, try_cast(f[1] AS BIGINT) AS prd_id, f[2] AS prd_key, f[3] AS prd_nm,
       try_cast(f[4] AS DOUBLE) AS prd_cost, f[5] AS prd_line,
       try_cast(f[6] AS DATE) AS prd_start_dt, try_cast(f[7] AS DATE) AS prd_end_dt
FROM loadable_feed_lines WHERE feed = 'crm_prd_info'
UNION ALL BY NAME
SELECT feed AS table_name, f[1] AS cid, try_cast(f[2] AS DATE) AS bdate, f[3] AS gen
FROM loadable_feed_lines WHERE feed = 'erp_cust_az12'
UNION ALL BY NAME
SELECT feed AS table_name, f[1] AS cid, f[2] AS cntry
FROM loadable_feed_lines WHERE feed = 'erp_loc_a101'
UNION ALL BY NAME
SELECT feed AS table_name, f[1] AS id, f[2] AS cat, f[3] AS subcat, f[4] AS maintenance
FROM loadable_feed_lines WHERE feed = 'erp_px_cat_g1v2'
