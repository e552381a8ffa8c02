WITH streamed AS (
    SELECT * FROM $sightings WHERE dimension = 'dealer' AND delivery_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id
                               ORDER BY delivery_no DESC, booked DESC NULLS LAST, member_label DESC NULLS LAST) = 1
)
SELECT dim_dealer_key AS prior_key, coalesce(dealer_id, member_id) AS dealer_id,
       CASE WHEN dimension IS NULL THEN dealer_name ELSE member_label END AS dealer_name
FROM stored_dim_dealer FULL JOIN streamed ON dealer_id IS NOT DISTINCT FROM member_id
