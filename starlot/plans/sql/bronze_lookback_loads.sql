SELECT * EXCLUDE (day_no, watermark), coalesce(day_no <= watermark, false) AS recovered
FROM $dated_batches
WHERE delivery_no IS NOT NULL AND (watermark IS NULL OR day_no > watermark - 30)
