-- The distinct buyers of the last 7, 30 and 90 days, for every day.
-- uses: sales_mart
SELECT order_date + days_ago::INT AS calendar_date,
       count(DISTINCT customer_id) FILTER (days_ago < 7) AS active_7,
       count(DISTINCT customer_id) FILTER (days_ago < 30) AS active_30,
       count(DISTINCT customer_id) AS active_90
FROM (
    SELECT customer_id, order_date, unnest(range(90)) AS days_ago
    FROM (SELECT DISTINCT customer_id, order_date FROM sales_mart)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
GROUP BY 1
