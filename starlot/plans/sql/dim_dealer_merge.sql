SELECT prior_key, member_id AS dealer_id, member_label AS dealer_name FROM $merged_members WHERE dimension = 'dealer'
