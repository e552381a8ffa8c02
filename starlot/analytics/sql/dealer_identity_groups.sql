WITH RECURSIVE names AS (
    SELECT DISTINCT dealer_id,
           nullif(translate(trim(dealer_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS name
    FROM (SELECT dealer_id, dealer_name FROM car_sales UNION SELECT dealer_id, dealer_name FROM stored_dim_dealer)
    WHERE dealer_id <> ''
), links AS (
    SELECT DISTINCT a.dealer_id, b.dealer_id AS partner FROM names AS a JOIN names AS b USING (name)
), reached(dealer_id, origin) AS (
    SELECT dealer_id, dealer_id FROM names
    UNION
    SELECT partner, origin FROM reached JOIN links USING (dealer_id) WHERE origin < partner
)
SELECT dealer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY dealer_id
