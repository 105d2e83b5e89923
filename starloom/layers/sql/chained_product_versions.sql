-- Every product version, cleaned, with the start date of the version that follows it.
SELECT v.prd_id,
       translate(v.prd_key[:5], '-', '_') AS cat_key,
       v.prd_key[7:] AS prd_key,
       v.prd_nm,
       coalesce(v.prd_cost, 0) AS prd_cost,
       coalesce(line.label, 'N/A') AS prd_line,
       v.prd_start_dt,
       lead(v.prd_start_dt) OVER (
           PARTITION BY v.prd_key
           ORDER BY v.prd_start_dt NULLS FIRST, v.prd_id NULLS FIRST, v.prd_nm NULLS FIRST,
                    v.prd_cost NULLS FIRST, v.prd_line NULLS FIRST
       ) AS next_start
FROM crm_prd_info AS v
LEFT JOIN (
    VALUES ('M', 'Montain'), ('R', 'Road'), ('T', 'Touring'), ('S', 'Others Sales')
) AS line(code, label) ON line.code = upper(trim(v.prd_line, ' '))
