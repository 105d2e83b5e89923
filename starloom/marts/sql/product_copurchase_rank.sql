-- Weighted PageRank after twenty iterations over the pairs that are bought together.
-- uses: basket_pairs
WITH RECURSIVE links(product_number, neighbour, weight) AS (
    SELECT product_a, product_b, orders FROM basket_pairs
    UNION ALL SELECT product_b, product_a, orders FROM basket_pairs
), nodes AS (
    SELECT product_number, count(*) AS neighbours, sum(weight)::BIGINT AS strength,
           count(*) OVER () AS n
    FROM links GROUP BY 1
), scores(iteration, product_number, score) AS (
    SELECT 0, product_number, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / n + 0.85 * fsum(score * weight / strength)
    FROM scores JOIN nodes USING (product_number) JOIN links USING (product_number)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n
)
SELECT product_number, neighbours, strength, score
FROM nodes JOIN scores USING (product_number)
WHERE iteration = 20
