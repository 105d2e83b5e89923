-- The cleaned customers with the number of their records.
-- uses: silver_customers
SELECT *
FROM silver_customers
JOIN (SELECT cst_id, count(*) AS records_seen FROM crm_cust_info GROUP BY 1) USING (cst_id)
