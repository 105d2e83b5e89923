-- Customer numbers that are missing, repeated or contradictory.
-- uses: silver_customers, silver_demographics, silver_locations
SELECT upper(rtrim(number, ' ')) AS customer_number,
       count(*) FILTER (source = 'crm') AS crm_rows,
       count(*) FILTER (source = 'demographics') AS demographic_rows,
       count(*) FILTER (source = 'locations') AS location_rows,
       count(DISTINCT nullif(gender, 'N/A')) > 1 AS gender_conflict,
       count(DISTINCT nullif(country, 'N/A')) > 1 AS country_conflict
FROM (
    SELECT 'crm', cst_key, cst_gndr, NULL FROM silver_customers WHERE cst_id IS NOT NULL
    UNION ALL SELECT 'demographics', cid, gen, NULL FROM silver_demographics
    UNION ALL SELECT 'locations', cid, NULL, cntry FROM silver_locations
) AS mentions(source, number, gender, country)
WHERE customer_number <> ''
GROUP BY 1
HAVING gender_conflict OR country_conflict
    OR crm_rows <> 1 OR demographic_rows <> 1 OR location_rows <> 1
