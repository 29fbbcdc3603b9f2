SELECT * FROM metric_archive WHERE ts >= TIMESTAMP '2023-11-20' AND ts < TIMESTAMP '2023-12-20'
