WITH days AS (SELECT * FROM stored_dim_date WHERE date_id BETWEEN 'DT02558' AND 'DT02647')
SELECT * FROM stored_fact_sales ANTI JOIN days USING (dim_date_key)
UNION ALL
SELECT * EXCLUDE (branch_id, dealer_id, date_id, model_id) FROM $keyed_sales SEMI JOIN days USING (date_id)
