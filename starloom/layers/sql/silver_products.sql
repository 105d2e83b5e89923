-- Every product version, valid until the day before the next one starts.
-- uses: chained_product_versions
SELECT * EXCLUDE (next_start), next_start - 1 AS prd_end_dt
FROM chained_product_versions
