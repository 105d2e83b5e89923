-- All products ranked by revenue and classed by the share of those before them.
-- uses: sales_mart, current_products
WITH earned AS (
    SELECT product_match AS product_number, count(m.product_number) AS lines,
           round(coalesce(fsum(sales_amount), 0), 2) AS revenue
    FROM current_products
    LEFT JOIN sales_mart AS m ON m.product_number = product_match
    WHERE product_match IS NOT NULL
    GROUP BY 1
), ranked AS (
    SELECT product_number, lines, revenue, row_number() OVER best AS place,
           if(cents > 0, (sum(cents) OVER best - cents) / sum(greatest(cents, 0)) OVER (), NULL)
               AS share_before
    FROM (SELECT *, round(revenue * 100)::BIGINT AS cents FROM earned)
    WINDOW best AS (ORDER BY revenue DESC, product_number)
)
SELECT *, CASE
    WHEN share_before IS NULL THEN 'D'
    WHEN share_before < 0.8 THEN 'A'
    WHEN share_before < 0.95 THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked
