SELECT
    date_trunc('hour', queue_start_time) + INTERVAL 1 HOUR AS tick,
    service_class AS wlm_queue_id,
    max(epoch_us(exec_end_time) // 1000 - epoch_us(queue_start_time) // 1000) / 1000
        AS lasthour_wlm_maxqueryexecutiontime_sec,
    avg(epoch_us(exec_end_time) // 1000 - epoch_us(queue_start_time) // 1000) / 1000
        AS lasthour_wlm_avgqueryexecutiontime_sec
FROM queue_log
WHERE userid <> 1
GROUP BY ALL
