-- The business keys that each loadable feed inserts, updates or deletes since it last loaded.
-- uses: judged_feed_lines
WITH loads AS (
    SELECT delivery_date, feed,
           lag(delivery_date) OVER (PARTITION BY feed ORDER BY delivery_date) AS previous
    FROM (
        SELECT delivery_date, feed FROM feed_lines
        EXCEPT
        SELECT delivery_date, feed FROM judged_feed_lines
        GROUP BY delivery_date, feed, file_no HAVING count(reason) > 10
    )
), typed AS (
    SELECT delivery_date, feed,
           [CASE kinds[i]
                WHEN 'text' THEN nullif(f, '')
                WHEN 'real' THEN try_cast(f AS DOUBLE)::TEXT
                WHEN 'date' THEN try_cast(f AS DATE)::TEXT
                ELSE try_cast(f AS BIGINT)::TEXT
            END FOR f, i IN fields] AS content
    FROM judged_feed_lines WHERE reason IS NULL
), copies AS (
    SELECT l.delivery_date, l.feed, content,
           count(*) FILTER (t.delivery_date = previous) AS copies_before,
           count(*) FILTER (t.delivery_date = l.delivery_date) AS copies_after
    FROM loads AS l
    JOIN typed AS t ON t.feed = l.feed AND t.delivery_date IN (l.delivery_date, previous)
    WHERE previous IS NOT NULL
    GROUP BY ALL
)
SELECT delivery_date, feed, nullif(upper(trim(content[1], ' ')), '') AS business_key,
       CASE WHEN sum(copies_before) = 0 THEN 'inserted'
            WHEN sum(copies_after) = 0 THEN 'deleted'
            ELSE 'updated' END AS action,
       sum(copies_before)::BIGINT AS lines_before, sum(copies_after)::BIGINT AS lines_after,
       sum(least(copies_before, copies_after))::BIGINT AS lines_kept
FROM copies
GROUP BY 1, 2, 3
HAVING bool_or(copies_before <> copies_after)
