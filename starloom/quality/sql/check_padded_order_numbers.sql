-- Raw sales lines whose order number starts or ends with a space.
SELECT * FROM crm_sales_details WHERE sls_ord_num LIKE ' %' OR sls_ord_num LIKE '% '
