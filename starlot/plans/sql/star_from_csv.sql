SELECT date_id, dealer_id, split_part(model_id, '-', 1) AS model_category,
       count(*) AS sale_rows, sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units
FROM $csv_sales
WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
GROUP BY ALL
