SELECT (EXISTS (
    FROM live_state WHERE kind = 'lock' AND xid = (SELECT max(xid) FROM vacuum_log)
))::INT AS current_is_vacuum_in_process
