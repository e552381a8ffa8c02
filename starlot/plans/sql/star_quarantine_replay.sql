WITH judged AS (
    SELECT *, coalesce(regexp_full_match(date_id, 'DT[0-9]{5}'), false) AS is_dated FROM $refined_sales
), usual AS (
    SELECT sale_year, sale_month, sale_day, date_id AS given_date_id
    FROM judged
    WHERE is_dated
    GROUP BY sale_year, sale_month, sale_day, date_id
    QUALIFY row_number() OVER (PARTITION BY sale_year, sale_month, sale_day ORDER BY count(*) DESC, date_id) = 1
)
SELECT branch_id, dealer_id, CASE WHEN is_dated THEN date_id ELSE given_date_id END AS date_id, model_id,
       revenue, units_sold, rev_per_unit
FROM judged LEFT JOIN usual USING (sale_year, sale_month, sale_day)
WHERE is_dated OR given_date_id IS NOT NULL
