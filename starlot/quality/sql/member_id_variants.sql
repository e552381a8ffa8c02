WITH spellings AS (
    SELECT dimension, member_id, count(*) AS sale_rows,
           translate(regexp_replace(member_id, '\A +| +\z', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id
    FROM $sightings
    WHERE delivery_no IS NULL
    GROUP BY dimension, member_id
)
SELECT dimension, member_id, sale_rows,
       first_value(member_id) OVER by_use AS usual_id, first_value(sale_rows) OVER by_use AS usual_rows
FROM spellings
WHERE plain_id IS NOT NULL
WINDOW by_use AS (PARTITION BY dimension, plain_id ORDER BY sale_rows DESC, member_id)
QUALIFY member_id <> usual_id
