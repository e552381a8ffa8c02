SELECT DISTINCT dimension, member_id, member_label FROM $sightings WHERE delivery_no IS NULL
