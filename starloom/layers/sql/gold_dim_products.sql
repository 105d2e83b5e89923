-- The product dimension as it is published.
-- uses: dated_dim_products
SELECT * EXCLUDE (start_date) FROM dated_dim_products
