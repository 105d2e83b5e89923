-- Units sold, returned and taken back per product. A customer's units of a product form a stack:
-- each day's purchases go on top, and then its returns come off.
-- uses: sales_mart
WITH days AS (
    SELECT customer_id, product_number, order_date,
           sum(greatest(quantity, 0)) AS bought, coalesce(sum(quantity), 0) AS net
    FROM sales_mart
    WHERE customer_id IS NOT NULL AND product_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), balances AS (
    SELECT *, sum(net) OVER (PARTITION BY customer_id, product_number ORDER BY order_date) AS balance
    FROM days
), heights AS (
    SELECT *, balance - least(0, min(balance) OVER own) AS height,
           balance - net - least(0, min(balance - net) OVER own) AS base
    FROM balances
    WINDOW own AS (PARTITION BY customer_id, product_number ORDER BY order_date)
), taken AS (
    SELECT product_number, later.order_date - p.order_date AS days_held,
           greatest(0, least(p.base + p.bought, min(later.height) OVER meanwhile)
                       - greatest(p.base, later.height)) AS units
    FROM heights AS p JOIN heights AS later USING (customer_id, product_number)
    WHERE later.order_date >= p.order_date
    WINDOW meanwhile AS (
        PARTITION BY customer_id, product_number, p.order_date ORDER BY later.order_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT product_number, sold_units, returned_units,
       coalesce(matched, 0)::BIGINT AS matched_units,
       coalesce(matched, 0) / nullif(sold_units, 0) AS return_rate, mean_days, net_revenue
FROM (
    SELECT product_number, sum(greatest(quantity, 0))::BIGINT AS sold_units,
           sum(greatest(-quantity::BIGINT, 0))::BIGINT AS returned_units,
           round(coalesce(fsum(if(quantity < 0, -abs(sales_amount), sales_amount)), 0), 2)
               AS net_revenue
    FROM sales_mart GROUP BY ALL
)
LEFT JOIN (
    SELECT product_number, sum(units) AS matched,
           sum(units * days_held) / nullif(sum(units), 0) AS mean_days
    FROM taken GROUP BY ALL
) USING (product_number)
