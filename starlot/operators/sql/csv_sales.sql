-- The typed sale on each good CSV line.
SELECT file_name, line_no, fields[1] AS branch_id, fields[2] AS dealer_id, fields[3] AS model_id,
       try_cast(fields[4] AS BIGINT) AS revenue, try_cast(fields[5] AS INTEGER) AS units_sold, fields[6] AS date_id,
       try_cast(fields[7] AS INTEGER) AS sale_day, try_cast(fields[8] AS INTEGER) AS sale_month,
       try_cast(fields[9] AS INTEGER) AS sale_year,
       fields[10] AS branch_name, fields[11] AS dealer_name, fields[12] AS product_name
FROM $judged_lines
WHERE verdict = 'good'
