-- Customers with every combination of their ERP rows, numbered without gaps.
-- uses: silver_customers, silver_demographics, silver_locations
SELECT row_number() OVER (
           ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST
       ) AS customer_key,
       *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cntry, cst_material_status,
           coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A'), bdate, cst_create_date
    FROM silver_customers
    LEFT JOIN silver_demographics AS d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(cst_key, ' '))
    LEFT JOIN silver_locations AS l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(cst_key, ' '))
    WHERE cst_id IS NOT NULL
) AS merged(customer_id, customer_number, first_name, country, marital_status, gender, birthdate,
            create_date)
