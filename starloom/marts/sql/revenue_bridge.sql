-- Per category, the change in yearly revenue split into volume, price, new and lost products.
-- uses: sales_mart
WITH yearly AS (
    SELECT category, product_number, year(order_date)::INT AS order_year,
           sum(quantity) AS units, round(fsum(sales_amount) * 100) AS cents
    FROM sales_mart
    WHERE quantity > 0 AND sales_amount > 0 AND product_number IS NOT NULL
      AND order_date >= DATE '1900-01-01'
    GROUP BY ALL
), paired AS (
    SELECT coalesce(new.category, old.category) AS category,
           coalesce(new.order_year, old.order_year + 1) AS order_year,
           old.cents AS before, new.cents AS after,
           round(old.cents * new.units / old.units) AS at_old_price
    FROM yearly AS old
    FULL JOIN yearly AS new
        ON new.product_number = old.product_number AND new.order_year = old.order_year + 1
)
SELECT category, order_year,
       coalesce(sum(before), 0) / 100 AS previous_revenue,
       coalesce(sum(-before) FILTER (after IS NULL), 0) / 100 AS lost_products,
       coalesce(sum(at_old_price - before), 0) / 100 AS volume_effect,
       coalesce(sum(after - at_old_price), 0) / 100 AS price_effect,
       coalesce(sum(after) FILTER (before IS NULL), 0) / 100 AS new_products,
       coalesce(sum(after), 0) / 100 AS revenue
FROM paired
WHERE order_year < 2026
GROUP BY ALL
