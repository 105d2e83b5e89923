-- Nulls, distinct values, padding and length of every raw column.
WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM crm_cust_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_prd_info', * FROM (SELECT COLUMNS(*)::TEXT FROM crm_prd_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_sales_details', * FROM (SELECT COLUMNS(*)::TEXT FROM crm_sales_details)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_cust_az12', * FROM (SELECT COLUMNS(*)::TEXT FROM erp_cust_az12)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_loc_a101', * FROM erp_loc_a101
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM erp_px_cat_g1v2
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, unnest(texts || others) AS column_name, texts
    FROM (VALUES
        ('crm_cust_info',
         ['cst_key', 'cst_firstname', 'cst_lastname', 'cst_material_status', 'cst_gndr'],
         ['cst_id', 'cst_create_date']),
        ('crm_prd_info', ['prd_key', 'prd_nm', 'prd_line'],
         ['prd_id', 'prd_cost', 'prd_start_dt', 'prd_end_dt']),
        ('crm_sales_details', ['sls_ord_num', 'sls_prd_key', 'sls_cust_id'],
         ['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price']),
        ('erp_cust_az12', ['cid', 'gen'], ['bdate']),
        ('erp_loc_a101', ['cid', 'cntry'], []),
        ('erp_px_cat_g1v2', ['id', 'cat', 'subcat', 'maintenance'], [])
    ) AS tables(table_name, texts, others)
)
SELECT table_name, column_name,
       count(cells.column_name) AS table_rows,
       count(cells.column_name) - count(cell) AS null_rows,
       count(DISTINCT if(cell = '-0.0' AND column_name NOT IN texts, '0.0', cell))
           AS distinct_values,
       if(column_name IN texts, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% '), NULL)
           AS padded_rows,
       if(column_name IN texts, max(length(cell)), NULL)::INT AS max_length
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, texts
