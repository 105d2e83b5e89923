-- Each line with the version of its customer that was valid on the order date.
-- uses: repaired_sales, customer_history
SELECT sls_ord_num, sls_cust_id, ordered AS sls_order_dt, amount AS sls_sales,
       version_no, valid_from, cst_material_status, cst_gndr
FROM repaired_sales
LEFT JOIN customer_history
    ON cst_id = customer_match
    AND ordered BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
