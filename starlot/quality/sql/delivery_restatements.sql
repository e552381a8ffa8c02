WITH totals AS (
    SELECT branch_id, dealer_id, date_id, model_id, delivery_no,
           [count(*), coalesce(sum(revenue), 0), coalesce(sum(units_sold), 0)] AS sent
    FROM $batches GROUP BY ALL
), compared AS (
    SELECT *, lag(sent) OVER (PARTITION BY branch_id, dealer_id, date_id, model_id ORDER BY delivery_no NULLS FIRST)
        AS earlier
    FROM totals
)
SELECT delivery_no, dealer_id, count(*) FILTER (earlier IS NULL) AS new_grains,
       count(*) FILTER (sent = earlier) AS unchanged_grains, count(*) FILTER (sent <> earlier) AS changed_grains,
       coalesce(sum(sent[2]) FILTER (earlier IS NULL), 0)::BIGINT AS revenue_added,
       coalesce(sum(sent[2] - earlier[2]) FILTER (sent <> earlier), 0)::BIGINT AS revenue_restated
FROM compared
WHERE delivery_no IS NOT NULL
GROUP BY delivery_no, dealer_id
