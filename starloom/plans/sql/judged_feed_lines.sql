-- Every data line of the six feeds with its fields and, if it cannot be loaded, the reason.
SELECT delivery_date, feed, file_no, line_text, fields, kinds,
       CASE
           WHEN len(fields) <> len(kinds) THEN 'field_count'
           WHEN list_bool_or([kinds[i] = 'text' AND length(f) > 50 FOR f, i IN fields])
               THEN 'too_long'
           WHEN list_bool_or([f <> '' AND NOT coalesce(CASE kinds[i]
                   WHEN 'text' THEN true
                   WHEN 'int' THEN regexp_full_match(f, '[+-]?[0-9]+')
                       AND try_cast(f AS INT) IS NOT NULL
                   WHEN 'long' THEN regexp_full_match(f, '[+-]?[0-9]+')
                       AND try_cast(f AS BIGINT) IS NOT NULL
                   WHEN 'real' THEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND isfinite(try_cast(f AS DOUBLE))
                   WHEN 'date' THEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_cast(f AS DATE) >= DATE '0001-01-01'
               END, false) FOR f, i IN [trim(field, ' ') FOR field IN fields]])
               THEN 'bad_value'
       END AS reason
FROM (
    SELECT delivery_date, feed, file_no, regexp_replace(l.line_text, '\r\z', '') AS line_text,
           string_split(regexp_replace(l.line_text, '\r\z', ''), ',') AS fields
    FROM feed_lines AS l
    WHERE line_no <> 1
)
JOIN (VALUES
    ('crm_cust_info', ['long', 'text', 'text', 'text', 'text', 'text', 'date']),
    ('crm_prd_info', ['long', 'text', 'text', 'real', 'text', 'date', 'date']),
    ('crm_sales_details', ['text', 'text', 'text', 'int', 'int', 'int', 'real', 'int', 'real']),
    ('erp_cust_az12', ['text', 'date', 'text']),
    ('erp_loc_a101', ['text', 'text']),
    ('erp_px_cat_g1v2', ['text', 'text', 'text', 'text'])
) AS declared(feed, kinds) USING (feed)
WHERE line_text <> ''
