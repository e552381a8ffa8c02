SELECT file_name,
       bool_or(line_no = 1 AND regexp_replace(line, '\A\x{FEFF}', '') = 'branch_id,dealer_id,model_id,revenue,'
           || 'units_sold,date_id,sale_day,sale_month,sale_year,branch_name,dealer_name,product_name') AS header_ok,
       count(*) FILTER (verdict = 'empty') AS empty_lines,
       count(*) FILTER (verdict = 'bad_quote') AS bad_quote_lines,
       count(*) FILTER (verdict = 'bad_width') AS bad_width_lines,
       count(*) FILTER (verdict = 'bad_number') AS bad_number_lines,
       count(*) FILTER (verdict = 'good') AS good_lines
FROM $judged_lines
GROUP BY file_name
