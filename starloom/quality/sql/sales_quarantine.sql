-- The raw sales lines that fail the gate, with all their reasons.
-- uses: repaired_sales, current_products
SELECT COLUMNS('^sls_'), reasons
FROM (
    SELECT s.*, concat_ws(',',
        if(order_match IS NULL, 'order_number', NULL),
        if(cst_id IS NULL, 'customer', NULL),
        if(product_key IS NULL, 'product', NULL),
        if(ordered BETWEEN DATE '1900-01-01' AND DATE '2026-01-01', NULL, 'order_date'),
        if(ordered > shipped OR ordered > due, 'date_order', NULL),
        if(amount > 0 AND sls_quantity > 0 AND price > 0 AND amount = sls_quantity * price,
           NULL, 'amount'),
        if(1 = row_number() OVER (
               PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
                            sls_due_dt, sls_sales, sls_quantity, sls_price
           ), NULL, 'repeat')
    ) AS reasons
    FROM repaired_sales AS s
    LEFT JOIN current_products USING (product_match)
    LEFT JOIN (SELECT DISTINCT cst_id FROM crm_cust_info) ON cst_id = customer_match
)
WHERE reasons <> ''
