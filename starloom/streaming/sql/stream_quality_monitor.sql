-- Defects of the resent lines in every seven-day window.
-- uses: repaired_lines
SELECT sent_at::DATE - days_in::INT AS window_start, count(*) AS lines,
       count(*) FILTER (bad_date) AS bad_dates, count(*) FILTER (bad_amount) AS bad_amounts,
       count(*) FILTER (bad_date OR bad_amount) AS bad_lines, bad_lines * 10 > lines AS alert
FROM (
    SELECT sent_at, unnest(range(7)) AS days_in, ordered IS NULL AS bad_date,
           (sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0
               AND abs(sls_sales - sls_quantity * sls_price) <= 0.005) IS NOT TRUE AS bad_amount
    FROM repaired_lines
    WHERE sent_at IS NOT NULL
)
GROUP BY 1
