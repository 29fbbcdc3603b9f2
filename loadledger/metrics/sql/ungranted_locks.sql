SELECT count(*) AS current_ungranted_locks_on_resources
FROM live_state
WHERE kind = 'lock' AND NOT is_granted AND pid <> 1002
