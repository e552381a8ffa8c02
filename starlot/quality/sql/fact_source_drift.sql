WITH source AS (
    SELECT branch_id, dealer_id, date_id, model_id, count(*) AS sale_rows, sum(revenue) AS revenue
    FROM car_sales GROUP BY ALL
), facts AS (
    SELECT branch_id, dealer_id, date_id, model_id, count(*) AS sale_rows, sum(revenue) AS revenue
    FROM $flat_facts GROUP BY ALL
), compared AS (
    SELECT coalesce(s.branch_id, f.branch_id) AS branch_id, coalesce(s.dealer_id, f.dealer_id) AS dealer_id,
           coalesce(s.date_id, f.date_id) AS date_id, coalesce(s.model_id, f.model_id) AS model_id,
           coalesce(s.sale_rows, 0) AS source_rows, coalesce(f.sale_rows, 0) AS fact_rows,
           coalesce(s.revenue, 0)::BIGINT AS source_revenue, coalesce(f.revenue, 0)::BIGINT AS fact_revenue
    FROM source AS s FULL JOIN facts AS f
      ON s.branch_id IS NOT DISTINCT FROM f.branch_id AND s.dealer_id IS NOT DISTINCT FROM f.dealer_id
     AND s.date_id = f.date_id AND s.model_id IS NOT DISTINCT FROM f.model_id
)
SELECT *, CASE WHEN fact_rows = 0 THEN 'only_source' WHEN source_rows = 0 THEN 'only_fact' ELSE 'differs' END AS drift_kind
FROM compared
WHERE date_id IN (SELECT date_id FROM source INTERSECT SELECT date_id FROM facts)
  AND (source_rows <> fact_rows OR source_revenue <> fact_revenue)
