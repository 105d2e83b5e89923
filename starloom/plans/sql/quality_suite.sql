-- The verdict and the number of rows of each of the 23 standard checks.
-- uses: check_key_violations, check_padded_names, profile_code_values, check_product_costs
-- uses: check_product_date_order, check_padded_order_numbers, check_orphan_products
-- uses: check_orphan_customers, check_order_dates, check_sales_date_order, check_sales_amounts
-- uses: profile_conformed_ids, check_birth_dates, silver_purge_null_customers
SELECT check_no::INT AS check_no,
       CASE
           WHEN check_no IN (4, 8, 18, 20, 21, 22, 23) THEN 'profile'
           WHEN count(found_by) = 0 THEN 'pass'
           ELSE 'fail'
       END AS status,
       count(found_by) AS result_rows
FROM range(1, 24) AS suite(check_no)
LEFT JOIN (
    SELECT 1 FROM check_key_violations WHERE source = 'silver.crm_cust_info'
    UNION ALL SELECT 2 FROM silver_purge_null_customers WHERE cst_id IS NULL
    UNION ALL SELECT 3 FROM check_padded_names WHERE source = 'silver.cst_lastname'
    UNION ALL SELECT 4 FROM profile_code_values WHERE source = 'silver.cst_gndr'
    UNION ALL SELECT 5 FROM check_key_violations WHERE source = 'bronze.crm_prd_info'
    UNION ALL SELECT 6 FROM check_padded_names WHERE source = 'bronze.prd_nm'
    UNION ALL SELECT 7 FROM check_product_costs
    UNION ALL SELECT 8 FROM profile_code_values WHERE source = 'bronze.prd_line'
    UNION ALL SELECT 9 FROM check_product_date_order
    UNION ALL SELECT 10 FROM check_padded_order_numbers
    UNION ALL SELECT 11 FROM check_orphan_products
    UNION ALL SELECT 12 FROM check_orphan_customers
    UNION ALL SELECT 13 FROM check_order_dates WHERE rule = 'malformed'
    UNION ALL SELECT 14 FROM check_order_dates WHERE rule = 'future'
    UNION ALL SELECT 15 FROM check_order_dates WHERE rule = 'out_of_range'
    UNION ALL SELECT 16 FROM check_sales_date_order
    UNION ALL SELECT 17 FROM check_sales_amounts
    UNION ALL SELECT 18 FROM profile_conformed_ids
    UNION ALL SELECT 19 FROM check_birth_dates
    UNION ALL SELECT 20 FROM profile_code_values WHERE source = 'bronze.gen'
    UNION ALL SELECT 21 FROM profile_code_values WHERE source = 'silver.gen'
    UNION ALL (SELECT 22 FROM erp_loc_a101 LIMIT 5)
    UNION ALL SELECT 23 FROM profile_code_values WHERE source = 'bronze.cntry'
) AS findings(found_by) ON found_by = check_no
GROUP BY suite.check_no
