-- Monthly revenue per product line beside earlier periods.
-- uses: sales_mart
WITH monthly AS (
    SELECT product_line, date_trunc('month', order_date)::DATE AS order_month,
           round(coalesce(fsum(sales_amount), 0), 2) AS revenue
    FROM sales_mart
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.product_line, m.order_month, m.revenue,
       max(e.revenue) FILTER (e.order_month + INTERVAL 1 MONTH = m.order_month) AS previous_month,
       max(e.revenue) FILTER (e.order_month + INTERVAL 1 YEAR = m.order_month) AS previous_year,
       round(fsum(e.revenue) FILTER (year(e.order_month) = year(m.order_month)), 2) AS year_to_date
FROM monthly AS m
JOIN monthly AS e
    ON e.product_line IS NOT DISTINCT FROM m.product_line AND e.order_month <= m.order_month
GROUP BY 1, 2, 3
