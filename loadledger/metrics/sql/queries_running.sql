SELECT count(*) AS current_queries_running
FROM live_state
WHERE kind = 'statement' AND userid > 1 AND rtrim(status, ' ') = 'Running'
