SELECT *, concat_ws(',',
    CASE WHEN regexp_full_match(coalesce(branch_id, ''), ' *') THEN 'branch_id' END,
    CASE WHEN regexp_full_match(coalesce(dealer_id, ''), ' *') THEN 'dealer_id' END,
    CASE WHEN regexp_full_match(coalesce(model_id, ''), ' *') THEN 'model_id' END,
    CASE WHEN NOT regexp_full_match(coalesce(date_id, ''), 'DT[0-9]{5}') THEN 'date_id' END,
    CASE WHEN coalesce(units_sold, 0) = 0 THEN 'units_sold' END) AS reasons
FROM car_sales
WHERE reasons <> ''
