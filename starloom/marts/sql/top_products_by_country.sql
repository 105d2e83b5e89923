-- The ten products with the most revenue per country and year.
-- uses: sales_mart
SELECT country, order_year,
       (row_number() OVER (
           PARTITION BY country, order_year ORDER BY revenue DESC, product_number
       ))::INT AS place,
       product_number, revenue, units
FROM (
    SELECT country, year(order_date)::INT AS order_year, product_number,
           round(coalesce(fsum(sales_amount), 0), 2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM sales_mart
    WHERE product_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
