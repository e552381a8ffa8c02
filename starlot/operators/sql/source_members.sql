-- Each member of the source table with its latest label.
SELECT dimension, member_id, member_label
FROM $sightings
WHERE delivery_no IS NULL
QUALIFY row_number() OVER (PARTITION BY dimension, member_id
                           ORDER BY booked DESC NULLS LAST, member_label DESC NULLS LAST) = 1
