-- The stored facts with the ids and labels of their keys, and numeric units.
SELECT branch_id, branch_name, dealer_id, dealer_name, date_id, model_id, model_category, revenue,
       CASE WHEN regexp_full_match(units_sold, '-?[0-9]{1,9}') THEN units_sold::INTEGER END AS units,
       rev_per_unit
FROM stored_fact_sales
LEFT JOIN stored_dim_branch USING (dim_branch_key)
LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
LEFT JOIN stored_dim_date USING (dim_date_key)
LEFT JOIN stored_dim_model USING (dim_model_key)
