-- All rows with a valid date_id, with their day number and the greatest day number of the batches before theirs.
WITH dated AS (
    SELECT *, substr(date_id, 3)::INTEGER AS day_no FROM $batches WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
), watermarks AS (
    SELECT delivery_no,
           max(max(day_no)) OVER (ORDER BY delivery_no NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM dated GROUP BY delivery_no
)
SELECT dated.*, watermark FROM dated JOIN watermarks ON dated.delivery_no IS NOT DISTINCT FROM watermarks.delivery_no
