-- Lines, revenue and load stamp of each month after those of 2025 were reloaded.
-- uses: repaired_sales
SELECT date_trunc('month', ordered)::DATE AS order_month,
       count(*) AS lines,
       round(coalesce(fsum(amount), 0), 2) AS revenue,
       min(stamp) AS first_loaded,
       max(stamp) AS last_loaded
FROM (
    SELECT *, if(year(ordered) = 2025, TIMESTAMP '2026-01-01', TIMESTAMP '2025-12-31') AS stamp
    FROM repaired_sales
)
GROUP BY 1
