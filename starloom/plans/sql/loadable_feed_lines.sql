-- The accepted lines of the latest delivery, for feeds without a file of more than ten rejects.
-- uses: judged_feed_lines
SELECT feed, [nullif(field, '') FOR field IN fields] AS f
FROM (
    SELECT *, count(reason) OVER (PARTITION BY feed, file_no) AS rejects
    FROM judged_feed_lines
    WHERE delivery_date = (SELECT max(delivery_date) FROM feed_lines)
)
QUALIFY max(rejects) OVER (PARTITION BY feed) <= 10 AND reason IS NULL
