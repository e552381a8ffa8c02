-- All rows with their calendar date, which is null unless it is real and plausible.
SELECT *, CASE WHEN sale_year BETWEEN 1900 AND 2099 THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
FROM $batches
