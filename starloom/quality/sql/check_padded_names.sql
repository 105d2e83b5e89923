-- Names that start or end with a space.
-- uses: silver_customers
SELECT *
FROM (
    SELECT 'bronze.cst_lastname', cst_lastname FROM crm_cust_info
    UNION ALL SELECT 'silver.cst_lastname', cst_lastname FROM silver_customers
    UNION ALL SELECT 'bronze.prd_nm', prd_nm FROM crm_prd_info
) AS texts(source, padded_value)
WHERE padded_value LIKE ' %' OR padded_value LIKE '% '
