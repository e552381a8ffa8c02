SELECT * EXCLUDE (branch_id, dealer_id, date_id, model_id) FROM $keyed_sales
