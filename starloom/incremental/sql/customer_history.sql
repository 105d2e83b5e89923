-- Each change of a customer's cleaned record, with its period of validity.
-- uses: ranked_customer_records
SELECT cst_id, (row_number() OVER timeline)::INT AS version_no, cst_key, cst_firstname,
       cst_lastname, cst_material_status, cst_gndr, cst_create_date AS valid_from,
       lead(cst_create_date) OVER timeline - 1 AS valid_to
FROM (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr] AS state
    FROM ranked_customer_records
    WHERE place_in_day = 1 AND cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
WINDOW timeline AS (PARTITION BY cst_id ORDER BY cst_create_date)
