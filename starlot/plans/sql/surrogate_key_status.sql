WITH stored AS $stored_members, used AS $fact_keys, found AS (
    SELECT dimension,
           (SELECT count(*) FROM stored WHERE stored.dimension = d.dimension) AS member_rows,
           (SELECT max(member_key) FROM stored WHERE stored.dimension = d.dimension) AS max_key,
           (SELECT max(member_key) FROM used WHERE used.dimension = d.dimension) AS max_fact_key
    FROM (VALUES ('branch'), ('dealer'), ('model'), ('date')) AS d(dimension)
)
SELECT *, greatest(max_key, max_fact_key, 0) + 1 AS next_key FROM found
