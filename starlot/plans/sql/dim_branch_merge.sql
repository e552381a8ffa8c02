SELECT prior_key, member_id AS branch_id, member_label AS branch_name FROM $merged_members WHERE dimension = 'branch'
