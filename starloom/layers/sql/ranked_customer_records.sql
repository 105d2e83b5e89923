-- Every customer record, cleaned, and ranked by its raw values within its id and within its day.
SELECT r.cst_id,
       r.cst_key,
       trim(r.cst_firstname, ' ') AS cst_firstname,
       trim(r.cst_lastname, ' ') AS cst_lastname,
       coalesce(marital.label, 'N/A') AS cst_material_status,
       coalesce(gender.label, 'N/A') AS cst_gndr,
       r.cst_create_date,
       row_number() OVER (PARTITION BY r.cst_id ORDER BY r.preference) AS place_in_id,
       row_number() OVER (PARTITION BY r.cst_id, r.cst_create_date ORDER BY r.preference)
           AS place_in_day
FROM (
    SELECT *, row_number() OVER (
        ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                 cst_lastname NULLS FIRST, cst_material_status NULLS FIRST, cst_gndr NULLS FIRST
    ) AS preference
    FROM crm_cust_info
) AS r
LEFT JOIN (VALUES ('S', 'Single'), ('M', 'Married')) AS marital(code, label)
    ON marital.code = upper(trim(r.cst_material_status, ' '))
LEFT JOIN (VALUES ('F', 'Female'), ('M', 'Male')) AS gender(code, label)
    ON gender.code = upper(trim(r.cst_gndr, ' '))
