-- Raw validity periods of negative length.
SELECT prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
