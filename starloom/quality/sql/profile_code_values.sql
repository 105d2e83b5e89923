-- Every spelling of gender, product line and country.
-- uses: silver_customers, silver_demographics
SELECT 'silver.cst_gndr' AS source, cst_gndr AS code_value
FROM silver_customers WHERE cst_id IS NOT NULL
UNION SELECT 'bronze.prd_line', prd_line FROM crm_prd_info
UNION SELECT 'bronze.gen', gen FROM erp_cust_az12
UNION SELECT 'silver.gen', gen FROM silver_demographics
UNION SELECT 'bronze.cntry', cntry FROM erp_loc_a101
