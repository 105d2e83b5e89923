-- Customers born on one day whose names are at most two edits apart. DuckDB's distance counts
-- bytes, so each character is first replaced by one byte that stands for it within the pair.
-- uses: personal_details
WITH named AS (
    SELECT customer_id, birthdate, string_split(first_name || ' ' || last_name, '') AS letters
    FROM personal_details
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, birthdate,
           a.letters AS x, b.letters AS y, list_distinct(a.letters || b.letters) AS alphabet
    FROM named AS a JOIN named AS b USING (birthdate)
    WHERE a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b, birthdate,
       levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN y], '')
       )::INT AS distance
FROM pairs
WHERE distance <= 2
