SELECT left(trim(plannode, ' '), 100) AS missingstats_plan_node
FROM (SELECT DISTINCT plannode FROM explain_log)
WHERE contains(plannode, 'missing statistics') AND NOT regexp_matches(plannode, '(?s)auto.health.check.')
