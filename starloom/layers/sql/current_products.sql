-- The dimension row that the sales of each product are booked to.
-- uses: dated_dim_products
SELECT upper(rtrim(product_number, ' ')) AS product_match, *
FROM dated_dim_products
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_match
    ORDER BY start_date DESC NULLS LAST, product_id DESC NULLS LAST, product_key DESC
)
