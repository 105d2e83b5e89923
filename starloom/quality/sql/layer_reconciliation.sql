-- Rows and amounts of each layer by order month.
-- uses: repaired_sales, gold_fact_sales
SELECT raw.order_month, bronze_rows, gold_rows, bronze_amount, silver_amount, gold_amount,
       no_customer, no_product
FROM (
    SELECT date_trunc('month', ordered)::DATE AS order_month, count(*) AS bronze_rows,
           round(coalesce(fsum(sls_sales), 0), 2) AS bronze_amount,
           round(coalesce(fsum(amount), 0), 2) AS silver_amount
    FROM repaired_sales GROUP BY 1
) AS raw
JOIN (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS gold_rows,
           round(coalesce(fsum(sales_amount), 0), 2) AS gold_amount,
           count(*) - count(customer_key) AS no_customer,
           count(*) - count(product_key) AS no_product
    FROM gold_fact_sales GROUP BY 1
) AS fact ON fact.order_month IS NOT DISTINCT FROM raw.order_month
