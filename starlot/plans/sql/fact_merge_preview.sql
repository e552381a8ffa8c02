WITH incoming AS (
    SELECT *, count(*) OVER (PARTITION BY dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key) AS rivals
    FROM $keyed_sales
), sole AS (
    SELECT * FROM incoming WHERE rivals = 1
), fates AS (
    SELECT dim_date_key, 'inserted' AS fate, revenue AS moved
    FROM incoming ANTI JOIN stored_fact_sales USING (dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key)
    UNION ALL
    SELECT dim_date_key, 'updated', coalesce(sole.revenue, 0) - coalesce(stored_fact_sales.revenue, 0)
    FROM sole JOIN stored_fact_sales USING (dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key)
    UNION ALL
    SELECT dim_date_key, 'rejected', 0
    FROM incoming SEMI JOIN stored_fact_sales USING (dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key)
    WHERE rivals > 1
    UNION ALL
    SELECT dim_date_key, 'kept', 0
    FROM stored_fact_sales ANTI JOIN sole USING (dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key)
)
SELECT date_id,
       count(*) FILTER (fate = 'inserted') AS inserted_rows, count(*) FILTER (fate = 'updated') AS updated_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows, count(*) FILTER (fate = 'kept') AS kept_rows,
       coalesce(sum(moved), 0)::BIGINT AS revenue_change
FROM fates LEFT JOIN stored_dim_date USING (dim_date_key)
GROUP BY date_id
