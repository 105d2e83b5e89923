-- Sales along the product hierarchy, with subtotals.
-- uses: sales_mart
SELECT (3 - grouping(category) - grouping(subcategory) - grouping(product_number))::INT AS depth,
       category, subcategory, product_number, count(*) AS lines,
       count(DISTINCT order_number) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       round(coalesce(fsum(sales_amount), 0), 2) AS revenue
FROM sales_mart
GROUP BY ROLLUP (category, subcategory, product_number)
HAVING count(*) > 0
