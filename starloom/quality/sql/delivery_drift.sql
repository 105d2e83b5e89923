-- Each column's share of blank fields, tested against that of the feed's previous delivery.
-- uses: judged_feed_lines
WITH counted AS (
    SELECT delivery_date, feed, column_name, count(*) AS lines,
           count(*) FILTER (trim(fields[ordinal_position], ' ') = '') AS blanks
    FROM judged_feed_lines
    JOIN information_schema.columns ON table_name = feed
    WHERE reason IS DISTINCT FROM 'field_count'
    GROUP BY ALL
), paired AS (
    SELECT *, lag(lines) OVER deliveries AS lines_before,
           lag(blanks) OVER deliveries AS blanks_before,
           (blanks + blanks_before) / (lines + lines_before) AS pooled
    FROM counted
    WINDOW deliveries AS (PARTITION BY feed, column_name ORDER BY delivery_date)
)
SELECT delivery_date, feed, column_name, lines, blanks,
       blanks / lines AS blank_share, blanks_before / lines_before AS previous_share,
       (blank_share - previous_share)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / lines + 1 / lines_before)), 0) AS z_score,
       coalesce(abs(z_score) > 4, false) AS drifted
FROM paired
