-- Raw demographics without the id prefix.
SELECT * REPLACE (regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid) FROM erp_cust_az12
