-- Days to ship and the late share per country and order month.
-- uses: sales_mart
SELECT country, order_month, count(*) AS lines, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days,
       avg((shipping_date > due_date)::INT) AS late_share
FROM (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month,
           (shipping_date - order_date)::INT AS days
    FROM sales_mart
)
WHERE days >= 0
GROUP BY 1, 2
