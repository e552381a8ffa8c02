WITH branches AS (
    SELECT branch_id, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM stored_dim_branch LEFT JOIN stored_fact_sales USING (dim_branch_key)
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
)
SELECT *, rank() OVER best_first AS revenue_rank, (sum(revenue) OVER best_first)::BIGINT AS running_revenue,
       sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS running_share
FROM branches
WINDOW best_first AS (ORDER BY revenue DESC)
