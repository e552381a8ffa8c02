SELECT dimension, member_id, count(*) AS estimated_rows, (SELECT count(*) FROM car_sales) AS total_rows
FROM $sightings
WHERE delivery_no IS NULL AND dimension <> 'date' AND member_id IS NOT NULL
GROUP BY dimension, member_id
HAVING count(*) * 200 >= (SELECT count(*) FROM car_sales)
