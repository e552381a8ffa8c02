WITH RECURSIVE ties AS (
    SELECT dealer_id, branch_id, sum(revenue) AS revenue
    FROM car_sales WHERE dealer_id <> '' AND branch_id <> '' GROUP BY ALL
), links AS (
    SELECT DISTINCT a.dealer_id, b.dealer_id AS partner FROM ties AS a JOIN ties AS b USING (branch_id)
), reached(dealer_id, origin) AS (
    SELECT dealer_id, dealer_id FROM ties
    UNION
    SELECT partner, origin FROM reached JOIN links USING (dealer_id) WHERE origin < partner
), dealers AS (
    SELECT dealer_id, min(origin) AS network_id FROM reached GROUP BY dealer_id
), networks AS (
    SELECT network_id, count(DISTINCT dealer_id) AS network_dealers, count(DISTINCT branch_id) AS network_branches,
           coalesce(sum(revenue), 0)::BIGINT AS network_revenue
    FROM ties JOIN dealers USING (dealer_id) GROUP BY network_id
)
SELECT * FROM dealers JOIN networks USING (network_id)
