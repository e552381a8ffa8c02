SELECT prior_key, member_id AS date_id FROM $merged_members WHERE dimension = 'date'
