-- The lines that were ordered but not shipped at the end of each month, per product line, and
-- apart from them the lines whose dates cannot tell.
-- uses: repaired_sales, current_products
WITH judged AS (
    SELECT product_line, ordered, shipped, due, amount,
           coalesce(ordered <= DATE '1900-01-01' OR ordered >= DATE '2099-12-31', true) AS undated,
           NOT coalesce(
               sls_ship_dt = 0 OR (shipped >= ordered AND shipped < DATE '2099-12-31'), false
           ) AS untraceable
    FROM repaired_sales LEFT JOIN current_products USING (product_match)
), counted AS (
    SELECT product_line, month_end, 'open' AS kind, amount,
           due > DATE '1900-01-01' AND due <= month_end AS overdue
    FROM judged
    JOIN (
        SELECT last_day(range) AS month_end
        FROM range(DATE '1900-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)
    ) ON ordered <= month_end AND month_end < coalesce(shipped, DATE '9999-12-31')
    WHERE NOT undated AND NOT untraceable
    UNION ALL
    SELECT product_line, last_day(ordered), 'untraceable', NULL, false
    FROM judged WHERE NOT undated AND untraceable AND ordered < DATE '2026-01-01'
    UNION ALL
    SELECT product_line, NULL, 'undated', NULL, false FROM judged WHERE undated
)
SELECT product_line, month_end,
       count(*) FILTER (kind = 'open') AS open_lines,
       round(coalesce(fsum(amount), 0), 2) AS open_amount,
       count(*) FILTER (overdue) AS overdue_lines,
       round(coalesce(fsum(amount) FILTER (overdue), 0), 2) AS overdue_amount,
       count(*) FILTER (kind = 'untraceable') AS untraceable_lines,
       count(*) FILTER (kind = 'undated') AS undated_lines
FROM counted
GROUP BY ALL
