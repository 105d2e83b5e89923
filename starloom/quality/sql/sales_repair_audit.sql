-- What cleaning does to amounts, prices and dates.
-- uses: repaired_sales
SELECT CASE
           WHEN sls_sales IS NULL AND amount IS NOT NULL THEN 'filled'
           WHEN sls_sales IS NOT NULL AND amount IS NULL THEN 'nulled'
           WHEN abs(sls_sales - amount) > 0.005 THEN 'changed'
           ELSE 'kept'
       END AS amount_action,
       CASE
           WHEN sls_price IS NULL AND price IS NOT NULL THEN 'filled'
           WHEN sls_price IS NOT NULL AND price IS NULL THEN 'nulled'
           WHEN abs(sls_price - price) > 0.005 THEN 'changed'
           ELSE 'kept'
       END AS price_action,
       count(*) AS lines,
       count(sls_order_dt) + count(sls_ship_dt) + count(sls_due_dt)
           - count(ordered) - count(shipped) - count(due) AS dates_lost,
       round(coalesce(fsum(sls_sales), 0), 2) AS amount_before,
       round(coalesce(fsum(amount), 0), 2) AS amount_after
FROM repaired_sales
GROUP BY 1, 2
