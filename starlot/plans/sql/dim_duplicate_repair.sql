WITH survivors AS (
    SELECT dimension, member_key, min(member_key) OVER (PARTITION BY dimension, member_id) AS survivor
    FROM $stored_members
    QUALIFY survivor <> member_key
)
SELECT coalesce(b.survivor, dim_branch_key) AS dim_branch_key, coalesce(d.survivor, dim_dealer_key) AS dim_dealer_key,
       coalesce(t.survivor, dim_date_key) AS dim_date_key, coalesce(m.survivor, dim_model_key) AS dim_model_key,
       revenue, units_sold, rev_per_unit,
       coalesce(b.survivor, d.survivor, t.survivor, m.survivor) IS NOT NULL AS rekeyed
FROM stored_fact_sales
LEFT JOIN survivors AS b ON b.dimension = 'branch' AND b.member_key = dim_branch_key
LEFT JOIN survivors AS d ON d.dimension = 'dealer' AND d.member_key = dim_dealer_key
LEFT JOIN survivors AS t ON t.dimension = 'date' AND t.member_key = dim_date_key
LEFT JOIN survivors AS m ON m.dimension = 'model' AND m.member_key = dim_model_key
