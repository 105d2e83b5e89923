-- Sets of two or more products that ten orders, and one order in a thousand, contain.
-- uses: basket_entries
WITH RECURSIVE total AS (
    SELECT count(DISTINCT order_number) AS n FROM basket_entries
), occurrences(order_number, products) AS (
    SELECT DISTINCT order_number, []::TEXT[] FROM basket_entries
    UNION ALL
    SELECT order_number, grown
    FROM (
        SELECT order_number, list_append(products, product_number) AS grown
        FROM occurrences JOIN basket_entries USING (order_number)
        WHERE len(products) = 0 OR product_number > products[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(10, n / 1000) FROM total)
)
SELECT products, len(products)::INT AS set_size, count(*) AS orders,
       count(*) / (SELECT n FROM total) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
