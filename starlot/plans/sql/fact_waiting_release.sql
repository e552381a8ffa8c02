WITH sales AS $keyed_sales,
-- A released sale has a key that no stored fact has, so only the sales that never waited replace anything.
ready AS (
    SELECT * FROM sales
    WHERE (branch_id IS NULL) = (dim_branch_key IS NULL) AND (dealer_id IS NULL) = (dim_dealer_key IS NULL)
      AND (date_id IS NULL) = (dim_date_key IS NULL) AND (model_id IS NULL) = (dim_model_key IS NULL)
), kept AS (
    SELECT * FROM stored_fact_sales AS f
    WHERE NOT EXISTS (
        SELECT 1 FROM ready AS r
        WHERE r.dim_branch_key IS NOT DISTINCT FROM f.dim_branch_key
          AND r.dim_dealer_key IS NOT DISTINCT FROM f.dim_dealer_key
          AND r.dim_date_key IS NOT DISTINCT FROM f.dim_date_key
          AND r.dim_model_key IS NOT DISTINCT FROM f.dim_model_key
    )
)
SELECT branch_id, dealer_id, date_id, model_id, revenue, units_sold, rev_per_unit FROM sales
UNION ALL
SELECT branch_id, dealer_id, date_id, model_id, revenue, units_sold, rev_per_unit
FROM kept
LEFT JOIN stored_dim_branch USING (dim_branch_key)
LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
LEFT JOIN stored_dim_date USING (dim_date_key)
LEFT JOIN stored_dim_model USING (dim_model_key)
