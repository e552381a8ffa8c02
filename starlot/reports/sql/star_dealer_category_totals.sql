SELECT ['dealer_category', 'dealer', 'category', 'all'][grouping(dealer_id, model_category) + 1] AS total_level,
       dealer_id, model_category, count(*) AS sale_rows, sum(revenue)::BIGINT AS revenue, sum(units)::BIGINT AS units,
       sum(revenue) / nullif(sum(units), 0) AS avg_price
FROM $flat_facts
GROUP BY CUBE (dealer_id, model_category)
HAVING count(*) > 0
