-- The newest record of each customer id, with trimmed names and readable codes.
-- uses: ranked_customer_records
SELECT * EXCLUDE (place_in_id, place_in_day)
FROM ranked_customer_records
WHERE place_in_id = 1
