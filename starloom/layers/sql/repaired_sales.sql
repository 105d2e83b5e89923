-- The lines of the sales feed beside their cleaned values.
-- uses: repaired_lines
SELECT * EXCLUDE (resent, sent_at) FROM repaired_lines WHERE NOT resent
