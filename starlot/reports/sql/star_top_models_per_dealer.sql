SELECT dealer_id,
       (row_number() OVER (PARTITION BY dealer_id ORDER BY sum(revenue) DESC, model_id))::INTEGER AS model_rank,
       model_id, count(*) AS sale_rows, sum(revenue)::BIGINT AS revenue
FROM $flat_facts
WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL AND revenue IS NOT NULL
GROUP BY dealer_id, model_id
QUALIFY model_rank <= 3
