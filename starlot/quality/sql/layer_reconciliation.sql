WITH layers AS (
    SELECT *, unnest(CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') THEN ['source', 'bronze', 'silver', 'gold']
                          ELSE ['source', 'quarantine'] END) AS found_in
    FROM car_sales
)
SELECT layer, count(found_in) AS row_count,
       coalesce(sum(revenue), 0)::BIGINT AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units,
       count(DISTINCT branch_id) AS branches, count(DISTINCT dealer_id) AS dealers,
       count(DISTINCT model_id) AS models, count(DISTINCT date_id) AS dates
FROM (VALUES ('source'), ('quarantine'), ('bronze'), ('silver'), ('gold')) AS l(layer)
LEFT JOIN layers ON layer = found_in
GROUP BY layer
