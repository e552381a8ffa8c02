SELECT prior_key, member_id AS model_id, member_label AS model_category FROM $merged_members WHERE dimension = 'model'
