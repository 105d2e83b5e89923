-- The cleaned customers, keyed in the order of the batch that first held them.
-- uses: silver_customers
SELECT row_number() OVER (ORDER BY first_batch, cst_id) AS customer_key, *
FROM silver_customers
JOIN (
    SELECT cst_id, min(batch) AS first_batch, max(batch) AS last_batch
    FROM (
        SELECT cst_id, CASE
            WHEN cst_create_date > DATE '2025-06-30' THEN 3
            WHEN cst_create_date >= DATE '2025-01-01' THEN 2
            ELSE 1
        END AS batch
        FROM crm_cust_info
    )
    GROUP BY 1
) USING (cst_id)
