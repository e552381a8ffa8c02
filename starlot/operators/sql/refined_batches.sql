-- The history and all deliveries as Silver rows.
SELECT * REPLACE (units_sold::VARCHAR AS units_sold),
       split_part(model_id, '-', 1) AS model_category,
       revenue::DOUBLE / nullif(units_sold, 0) AS rev_per_unit
FROM $batches
