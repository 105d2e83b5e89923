-- Sales for every subset of four customer traits.
-- uses: sales_mart
SELECT grouping(country, gender, marital_status, age_band)::INT AS rolled_up,
       country, gender, marital_status, age_band, count(*) AS lines,
       count(DISTINCT customer_id) AS customers,
       round(coalesce(fsum(sales_amount), 0), 2) AS revenue
FROM (
    SELECT *, (date_sub('year', birthdate, DATE '2026-01-01') // 10 * 10)::INT AS age_band
    FROM sales_mart
)
GROUP BY CUBE (country, gender, marital_status, age_band)
HAVING count(*) > 0
