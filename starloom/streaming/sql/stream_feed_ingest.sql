-- The accepted sales lines of every delivery, typed and cleaned.
-- uses: judged_feed_lines
SELECT delivery_date, file_no, nullif(fields[1], '') AS sls_ord_num,
       nullif(fields[2], '') AS sls_prd_key, nullif(fields[3], '') AS sls_cust_id,
       days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
       coalesce(quantity * abs(price), if(amount > 0, amount, NULL)) AS sls_sales,
       quantity AS sls_quantity, if(price > 0, price, amount / nullif(quantity, 0)) AS sls_price
FROM (
    SELECT *, try_cast(fields[7] AS DOUBLE) AS amount, try_cast(fields[8] AS INT) AS quantity,
           try_cast(fields[9] AS DOUBLE) AS price,
           [if(regexp_full_match(d, '[0-9]{8}'), try_strptime(d, '%Y%m%d')::DATE, NULL)
               FOR d IN [try_cast(field AS INT)::TEXT FOR field IN fields[4:6]]] AS days
    FROM judged_feed_lines
    WHERE feed = 'crm_sales_details' AND reason IS NULL
)
