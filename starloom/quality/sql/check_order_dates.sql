-- One row per raw order date and numeric rule that it breaks.
SELECT rule, nullif(sls_order_dt, 0) AS sls_order_dt
FROM (
    SELECT 'malformed' AS rule, sls_order_dt FROM crm_sales_details
    WHERE NOT regexp_full_match(sls_order_dt::TEXT, '[0-9]{8}')
    UNION ALL SELECT 'future', sls_order_dt FROM crm_sales_details
    WHERE sls_order_dt > 20260101
    UNION ALL SELECT 'out_of_range', sls_order_dt FROM crm_sales_details
    WHERE sls_order_dt NOT BETWEEN 19000101 AND 20260101
)
