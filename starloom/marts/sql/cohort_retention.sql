-- Active customers and revenue of each first-purchase month, by months since.
-- uses: sales_mart
WITH activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers,
           round(coalesce(fsum(sales_amount), 0), 2) AS revenue
    FROM (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
            AS cohort_month
        FROM sales_mart
        WHERE customer_id IS NOT NULL AND order_date BETWEEN DATE '1900-01-01' AND DATE '2026-01-01'
    )
    GROUP BY ALL
)
SELECT cohort_month, a.months_since, a.active_customers, founders.active_customers AS cohort_size,
       a.active_customers / founders.active_customers AS retention, a.revenue
FROM activity AS a
JOIN activity AS founders USING (cohort_month)
WHERE founders.months_since = 0
