-- Lines priced more than five times above or below the median of their product.
-- uses: repaired_sales
SELECT sls_ord_num, product_match AS product_number, ordered AS sls_order_dt, price AS sls_price,
       quantile_disc(price, 0.5) OVER (PARTITION BY product_match) AS median_price
FROM repaired_sales
WHERE product_match IS NOT NULL AND price > 0
QUALIFY price > 5 * median_price OR price * 5 < median_price
