WITH arrived AS (
    SELECT 1 AS round_no, * FROM $batches WHERE delivery_no IS NULL
    UNION ALL
    SELECT 2 AS round_no, * FROM $batches
), sizes AS (
    SELECT round_no, count(sale.round_no) AS sales, coalesce(sum(revenue), 0)::BIGINT AS revenue,
           count(DISTINCT branch_id) + (count(branch_id) < count(sale.round_no))::INTEGER AS branches,
           count(DISTINCT dealer_id) + (count(dealer_id) < count(sale.round_no))::INTEGER AS dealers,
           count(DISTINCT model_id) + (count(model_id) < count(sale.round_no))::INTEGER AS models,
           count(DISTINCT date_id) + (count(date_id) < count(sale.round_no))::INTEGER AS dates
    FROM (VALUES (1), (2)) AS runs(round_no) LEFT JOIN arrived AS sale USING (round_no)
    GROUP BY round_no
), tasks(step, task) AS (
    VALUES (1, 'silver'), (2, 'dim_branch'), (3, 'dim_dealer'), (4, 'dim_model'), (5, 'dim_date'), (6, 'fact_sales')
)
SELECT own.round_no, task, own.sales AS silver_rows,
       if(step >= 2, own.branches, earlier.branches) AS branch_rows,
       if(step >= 3, own.dealers, earlier.dealers) AS dealer_rows,
       if(step >= 4, own.models, earlier.models) AS model_rows,
       if(step >= 5, own.dates, earlier.dates) AS date_rows,
       if(step >= 6, own.sales, earlier.sales) AS fact_rows,
       if(step >= 6, own.revenue, earlier.revenue) AS fact_revenue
FROM tasks, sizes AS own LEFT JOIN sizes AS earlier ON earlier.round_no = own.round_no - 1
