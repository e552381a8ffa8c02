-- Every CSV line with its fields and, unless it is a header, its verdict.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r\z', '') AS line FROM car_sales_csv
), split AS (
    SELECT *,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           [nullif(replace(regexp_replace(field, '(?s)\A"(.*)"\z', '\1'), '""', '"'), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lines
)
SELECT *,
       CASE WHEN line_no = 1 THEN NULL
            WHEN line = '' THEN 'empty'
            WHEN NOT well_quoted THEN 'bad_quote'
            WHEN len(fields) <> 12 THEN 'bad_width'
            WHEN list_bool_or([fields[place] IS NOT NULL
                               AND (NOT regexp_full_match(fields[place], '-?[0-9]+')
                                    OR try_cast(fields[place] AS BIGINT) IS NULL
                                    OR place <> 4 AND try_cast(fields[place] AS INTEGER) IS NULL)
                               FOR place IN [4, 5, 7, 8, 9]]) THEN 'bad_number'
            ELSE 'good' END AS verdict
FROM split
