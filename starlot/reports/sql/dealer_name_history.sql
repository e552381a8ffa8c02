WITH daily AS (
    SELECT dealer_id, date_id, dealer_name
    FROM $dated_batches
    WHERE dealer_id IS NOT NULL AND dealer_name IS NOT NULL
    GROUP BY dealer_id, date_id, dealer_name
    QUALIFY row_number() OVER (PARTITION BY dealer_id, date_id ORDER BY count(*) DESC, dealer_name DESC) = 1
), starts AS (
    SELECT * FROM daily QUALIFY dealer_name IS DISTINCT FROM lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY date_id)
)
SELECT dealer_id, (row_number() OVER versions)::INTEGER AS version_no, dealer_name,
       date_id AS from_date_id, lead(date_id) OVER versions AS to_date_id
FROM starts
WINDOW versions AS (PARTITION BY dealer_id ORDER BY date_id)
