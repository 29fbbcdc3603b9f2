SELECT
    service_class AS wlm_queue_id,
    max(epoch_us(exec_end_time) // 1000 - epoch_us(queue_start_time) // 1000) / 1000
        AS lasthour_wlm_maxqueryexecutiontime_sec,
    avg(epoch_us(exec_end_time) // 1000 - epoch_us(queue_start_time) // 1000) / 1000
        AS lasthour_wlm_avgqueryexecutiontime_sec
FROM queue_log
WHERE userid <> 1
    AND queue_start_time >= TIMESTAMP '2024-01-30 14:00:00' AND queue_start_time < TIMESTAMP '2024-01-30 15:00:00'
GROUP BY ALL
