-- Each resent order's messages, and the lines and amount of the newest.
-- uses: repaired_lines
SELECT order_match AS order_number, count(DISTINCT sent_at) AS messages,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       count(*) FILTER (is_newest) AS lines,
       round(coalesce(fsum(amount) FILTER (is_newest), 0), 2) AS amount
FROM (
    SELECT DISTINCT *, sent_at = max(sent_at) OVER (PARTITION BY order_match) AS is_newest
    FROM repaired_lines
    WHERE order_match IS NOT NULL AND sent_at IS NOT NULL
)
GROUP BY 1
