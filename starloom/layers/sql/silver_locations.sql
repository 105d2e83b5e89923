-- ERP locations without dashes in the id, and with standard country names.
SELECT translate(cid, '-', '') AS cid, coalesce(country.label, trim(cntry, ' '), 'N/A') AS cntry
FROM erp_loc_a101
LEFT JOIN (
    VALUES ('DE', 'Germany'), ('US', 'United States'), ('USA', 'United States'), ('', 'N/A')
) AS country(code, label) ON country.code = upper(trim(cntry, ' '))
