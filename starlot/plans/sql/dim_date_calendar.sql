WITH sales AS (SELECT * FROM $calendar_batches WHERE delivery_no IS NULL AND date_id IS NOT NULL),
elected AS (
    SELECT date_id, sale_date AS calendar_date FROM sales WHERE sale_date IS NOT NULL GROUP BY date_id, sale_date
    QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY count(*) DESC, sale_date) = 1
), keys AS (SELECT date_id, min(dim_date_key) AS dim_date_key FROM stored_dim_date GROUP BY date_id)
SELECT date_id, dim_date_key, calendar_date,
       quarter(calendar_date)::INTEGER AS calendar_quarter, isodow(calendar_date)::INTEGER AS iso_weekday,
       count(DISTINCT sale_date) AS distinct_dates, count(*) AS sale_rows,
       count(*) FILTER (sale_date IS NULL OR sale_date <> calendar_date) AS other_rows
FROM sales LEFT JOIN elected USING (date_id) LEFT JOIN keys USING (date_id)
GROUP BY date_id, dim_date_key, calendar_date
