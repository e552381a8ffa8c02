-- The source table as Silver rows.
SELECT * EXCLUDE (delivery_no) FROM $refined_batches WHERE delivery_no IS NULL
