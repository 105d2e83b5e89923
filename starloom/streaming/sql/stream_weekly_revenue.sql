-- Weekly totals of the distinct, dated sales lines.
-- uses: repaired_sales
SELECT date_trunc('week', ordered)::DATE AS week_start, count(*) AS lines,
       coalesce(sum(sls_quantity), 0)::BIGINT AS units,
       round(coalesce(fsum(amount), 0), 2) AS revenue
FROM (SELECT DISTINCT * FROM repaired_sales)
WHERE ordered IS NOT NULL
GROUP BY 1
