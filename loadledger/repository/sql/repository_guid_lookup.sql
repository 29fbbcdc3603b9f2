SELECT * FROM metric_archive
WHERE guid = (SELECT arg_max(guid, id) FROM metric_archive WHERE filters_table_name IS NOT NULL)
