-- ERP demographics without the id prefix and future birth dates, and with readable genders.
SELECT regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid,
       if(bdate <= DATE '2026-01-01', bdate, NULL) AS bdate,
       coalesce(gender.label, 'N/A') AS gen
FROM erp_cust_az12
LEFT JOIN (
    VALUES ('F', 'Female'), ('FEMALE', 'Female'), ('M', 'Male'), ('MALE', 'Male')
) AS gender(code, label) ON gender.code = upper(trim(gen, ' '))
