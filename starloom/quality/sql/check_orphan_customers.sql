-- Raw sales lines that state an unknown customer; all lines if no customer is known.
-- uses: repaired_sales
SELECT COLUMNS('^sls_')
FROM repaired_sales
ANTI JOIN crm_cust_info ON cst_id = customer_match
WHERE sls_cust_id IS NOT NULL OR (SELECT count(cst_id) FROM crm_cust_info) = 0
