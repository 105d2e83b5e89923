-- Each customer's number, lower-cased names and earliest plausible birth date.
-- uses: silver_customers, silver_demographics
SELECT cst_id AS customer_id,
       nullif(upper(rtrim(cst_key, ' ')), '') AS number,
       nullif(lower(cst_firstname), '') AS first_name,
       nullif(lower(cst_lastname), '') AS last_name,
       min(bdate) FILTER (bdate >= DATE '1924-01-01') AS birthdate
FROM silver_customers
LEFT JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
WHERE cst_id IS NOT NULL
GROUP BY ALL
