-- Per category, the least-squares slope of centred log units on centred log price.
-- uses: sales_mart
WITH observed AS (
    SELECT category, product_number, ln(quantile_disc(price, 0.5)) AS x, ln(sum(quantity)) AS y
    FROM sales_mart
    WHERE category IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND price > 0
    GROUP BY category, product_number, date_trunc('month', order_date)
    HAVING count(*) >= 3
), centred AS (
    SELECT category, product_number, x - avg(x) OVER product AS x, y - avg(y) OVER product AS y
    FROM observed
    WINDOW product AS (PARTITION BY product_number)
)
SELECT category, count(DISTINCT product_number) AS products, count(*) AS observations,
       if(fsum(x * x) >= 1e-9, fsum(x * y) / fsum(x * x), NULL) AS elasticity
FROM centred
GROUP BY 1
