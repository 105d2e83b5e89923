-- Every raw line, sold or resent, beside its cleaned values and the keys it is matched by.
SELECT * EXCLUDE (days),
       days[1] AS ordered, days[2] AS shipped, days[3] AS due,
       coalesce(sls_quantity * abs(sls_price), if(sls_sales > 0, sls_sales, NULL)) AS amount,
       if(sls_price > 0, sls_price, sls_sales / nullif(sls_quantity, 0)) AS price,
       nullif(upper(trim(sls_ord_num, ' ')), '') AS order_match,
       upper(rtrim(sls_prd_key, ' ')) AS product_match,
       if(regexp_full_match(sls_cust_id, ' *[+-]?[0-9]+ *'), try_cast(sls_cust_id AS BIGINT), NULL)
           AS customer_match
FROM (
    SELECT *, [if(regexp_full_match(d, '[0-9]{8}'), try_strptime(d, '%Y%m%d')::DATE, NULL)
                  FOR d IN [sls_order_dt, sls_ship_dt, sls_due_dt]::TEXT[]] AS days
    FROM (
        SELECT false AS resent, * FROM crm_sales_details
        UNION ALL BY NAME
        SELECT true AS resent, * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at)
        FROM crm_sales_resends
    )
)
