-- How often each line occurs in a delivery and in the one before.
WITH copies AS (
    SELECT delivery_date, feed, regexp_replace(line_text, '\r\z', '') AS line, count(*) AS n
    FROM feed_lines
    WHERE line_no <> 1 AND line <> ''
    GROUP BY ALL
), steps AS (
    SELECT delivery_date AS later, lag(delivery_date) OVER (ORDER BY delivery_date) AS earlier
    FROM (SELECT DISTINCT delivery_date FROM feed_lines)
    QUALIFY earlier IS NOT NULL
)
SELECT later AS delivery_date, feed, line AS line_text,
       coalesce(old.n, 0) AS copies_before, coalesce(new.n, 0) AS copies_after
FROM (SELECT * FROM steps JOIN copies ON delivery_date = earlier) AS old
FULL JOIN (SELECT * FROM steps JOIN copies ON delivery_date = later) AS new
    USING (later, feed, line)
