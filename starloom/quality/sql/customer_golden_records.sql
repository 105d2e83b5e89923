-- Per person, each attribute from the newest record of any of their ids that knows it.
-- uses: ranked_customer_records, customer_identity_clusters
SELECT master_id, cluster_size, count(*) AS records,
       arg_max(cst_key, (recency, cst_key)) AS cst_key,
       arg_max(cst_firstname, (recency, cst_firstname)) AS cst_firstname,
       arg_max(cst_lastname, (recency, cst_lastname)) AS cst_lastname,
       arg_max(cst_material_status, (recency, cst_material_status)) AS cst_material_status,
       arg_max(cst_gndr, (recency, cst_gndr)) AS cst_gndr,
       min(cst_create_date) AS first_seen, max(cst_create_date) AS last_seen
FROM (
    SELECT cst_id, cst_create_date,
           rank() OVER (ORDER BY cst_create_date NULLS FIRST, cst_id) AS recency,
           list_filter([COLUMNS('^cst_(key|firstname|lastname|material_status|gndr)$')],
                       lambda text: trim(text, ' ') NOT IN ('', 'N/A'))[1]
    FROM ranked_customer_records
)
JOIN customer_identity_clusters ON customer_id = cst_id
GROUP BY master_id, cluster_size
