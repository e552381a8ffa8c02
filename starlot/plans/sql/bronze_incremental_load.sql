SELECT *
FROM car_sales
WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
  AND date_id > (SELECT coalesce(max(last_load), '') FROM load_control WHERE source_name = 'car_sales')
