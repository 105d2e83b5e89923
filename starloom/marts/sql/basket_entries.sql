-- The distinct known products of each numbered order.
-- uses: sales_mart
SELECT DISTINCT order_number, product_number
FROM sales_mart
WHERE order_number IS NOT NULL AND product_number IS NOT NULL
