WITH arrivals AS (
    SELECT delivery_no, CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') THEN date_id END AS booked, 1 AS arrived
    FROM $batches
    UNION ALL SELECT NULL, NULL, NULL -- run 0 takes place even without a history
), runs AS (
    SELECT (row_number() OVER in_order - 1)::INTEGER AS run_no, delivery_no,
           max(max(booked)) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_load,
           max(max(booked)) OVER in_order AS current_load
    FROM arrivals GROUP BY delivery_no
    WINDOW in_order AS (ORDER BY delivery_no NULLS FIRST)
), counted AS (
    SELECT runs.*,
           count(*) FILTER (booked > coalesce(last_load, '')) AS rows_loaded,
           count(*) FILTER (booked <= last_load) AS rows_late,
           count(arrived) FILTER (booked IS NULL) AS rows_invalid
    FROM runs JOIN arrivals ON runs.delivery_no IS NOT DISTINCT FROM arrivals.delivery_no
    GROUP BY ALL
)
SELECT *, (sum(rows_loaded) OVER (ORDER BY run_no))::BIGINT AS bronze_rows FROM counted
