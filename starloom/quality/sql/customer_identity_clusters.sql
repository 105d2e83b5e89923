-- For each customer, the smallest id and the number of ids that a chain of links reaches.
-- uses: personal_details
WITH RECURSIVE links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM personal_details AS a JOIN personal_details AS b USING (number)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM personal_details AS a JOIN personal_details AS b USING (first_name, last_name, birthdate)
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM personal_details
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS master_id, count(*) AS cluster_size FROM reach GROUP BY 1
