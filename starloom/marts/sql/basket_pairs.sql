-- Pairs of products that share at least five orders.
-- uses: basket_entries
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_number) AS n FROM basket_entries)
SELECT *, orders / orders_a AS confidence_ab, orders / orders_b AS confidence_ba,
       orders * (SELECT count(DISTINCT order_number) FROM basket_entries) / (orders_a * orders_b)
           AS lift
FROM (
    SELECT a.product_number AS product_a, b.product_number AS product_b, count(*) AS orders,
           a.n AS orders_a, b.n AS orders_b
    FROM held AS a JOIN held AS b USING (order_number)
    WHERE a.product_number < b.product_number
    GROUP BY ALL
)
WHERE orders >= 5
