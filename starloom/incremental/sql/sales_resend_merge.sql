-- The cleaned sales, with each resent order replaced by its newest message.
-- uses: repaired_lines
WITH newest AS (
    SELECT DISTINCT *
    FROM repaired_lines
    WHERE resent AND order_match IS NOT NULL
    QUALIFY sent_at = max(sent_at) OVER (PARTITION BY order_match)
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, ordered AS sls_order_dt, shipped AS sls_ship_dt,
       due AS sls_due_dt, amount AS sls_sales, sls_quantity, price AS sls_price, sent_at
FROM (
    SELECT * FROM newest
    UNION ALL
    SELECT * FROM repaired_lines ANTI JOIN newest USING (order_match) WHERE NOT resent
)
