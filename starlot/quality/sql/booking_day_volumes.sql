WITH booked AS (
    SELECT day_no, count(*) AS sale_rows FROM $dated_batches WHERE delivery_no IS NULL GROUP BY day_no
), days AS (
    SELECT day_no, coalesce(sale_rows, 0) AS sale_rows
    FROM (SELECT unnest(generate_series(min(day_no), max(day_no))) AS day_no FROM booked)
    LEFT JOIN booked USING (day_no)
), compared AS (
    SELECT *, median(sale_rows) OVER (PARTITION BY day_no % 7 ORDER BY day_no
                                      ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM days
)
SELECT printf('DT%05d', day_no) AS date_id, sale_rows, usual_rows,
       CASE WHEN sale_rows = 0 THEN 'missing'
            WHEN (sale_rows - usual_rows) * (sale_rows - usual_rows) <= 4 * usual_rows THEN 'usual'
            WHEN sale_rows * 1.45::DOUBLE < usual_rows THEN 'low'
            WHEN sale_rows > usual_rows * 1.45::DOUBLE THEN 'high'
            ELSE 'usual' END AS volume
FROM compared
