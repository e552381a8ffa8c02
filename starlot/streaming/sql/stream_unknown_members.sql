SELECT dimension, member_id, min(delivery_no) AS first_delivery_no, max(delivery_no) AS last_delivery_no,
       count(*) AS sale_rows, sum(revenue)::BIGINT AS revenue
FROM $sightings AS seen ANTI JOIN $stored_members AS stored USING (dimension, member_id)
WHERE delivery_no IS NOT NULL AND member_id IS NOT NULL
GROUP BY dimension, member_id
