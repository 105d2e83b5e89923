-- One row per numbered order.
-- uses: repaired_sales
SELECT order_match AS order_number, min(cst_id) AS customer_id, min(ordered) AS order_date,
       count(*) AS lines, coalesce(sum(sls_quantity), 0)::BIGINT AS units,
       round(coalesce(fsum(amount), 0), 2) AS amount,
       count(DISTINCT cst_id) > 1 OR count(DISTINCT ordered) > 1 AS conflicting
FROM repaired_sales
LEFT JOIN (SELECT DISTINCT cst_id FROM crm_cust_info) ON cst_id = customer_match
WHERE order_match IS NOT NULL
GROUP BY 1
