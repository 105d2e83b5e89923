-- The lines that cannot be loaded.
-- uses: judged_feed_lines
SELECT * EXCLUDE (fields, kinds) FROM judged_feed_lines WHERE reason IS NOT NULL
