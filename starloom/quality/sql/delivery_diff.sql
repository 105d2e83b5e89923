-- The lines whose number of copies differs from the delivery before.
-- uses: compared_deliveries
SELECT * FROM compared_deliveries WHERE copies_before <> copies_after
