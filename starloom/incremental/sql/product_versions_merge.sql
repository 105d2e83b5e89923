-- All cleaned versions, and what merging those from 2025 on does to each.
-- uses: chained_product_versions
SELECT * EXCLUDE (next_start),
       next_start - 1 AS prd_end_dt,
       CASE
           WHEN prd_start_dt >= DATE '2025-01-01' THEN 'inserted'
           WHEN next_start >= DATE '2025-01-01' THEN 'closed'
           ELSE 'unchanged'
       END AS action
FROM chained_product_versions
