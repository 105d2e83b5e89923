-- Customer and product ids that are null or repeated.
-- uses: silver_customers
SELECT source, id, count(*) AS occurences
FROM (
    SELECT 'bronze.crm_cust_info', cst_id FROM crm_cust_info
    UNION ALL SELECT 'silver.crm_cust_info', cst_id FROM silver_customers
    UNION ALL SELECT 'bronze.crm_prd_info', prd_id FROM crm_prd_info
) AS ids(source, id)
GROUP BY ALL
HAVING id IS NULL OR occurences > 1
