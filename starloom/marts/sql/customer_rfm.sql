-- Every buyer's recency, frequency and spend, scored by how many buyers are worse.
-- uses: order_summary
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
           count(*) AS orders, round(fsum(amount), 2) AS spend
    FROM order_summary
    WHERE customer_id IS NOT NULL AND order_date BETWEEN DATE '1900-01-01' AND DATE '2026-01-01'
    GROUP BY 1
)
