-- Products with two versions valid on one day, found by comparing every two versions.
-- uses: silver_products
WITH periods AS MATERIALIZED (
    SELECT row_number() OVER () AS n, upper(rtrim(prd_key, ' ')) AS product_number,
           prd_start_dt AS starts, coalesce(prd_end_dt, 'infinity') AS ends
    FROM silver_products
    WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
)
SELECT *
FROM (
    SELECT product_number, count(*) AS versions, count(*) FILTER (isinf(ends)) AS open_versions
    FROM periods GROUP BY 1
)
JOIN (
    SELECT product_number, count(*) AS overlapping_pairs,
           min(greatest(a.starts, b.starts)) AS first_overlap
    FROM periods AS a JOIN periods AS b USING (product_number)
    WHERE a.n < b.n AND greatest(a.starts, b.starts) <= least(a.ends, b.ends)
    GROUP BY 1
) USING (product_number)
