SELECT file_name, arg_max(export_id, (exported_at, export_id)) AS export_id, max(exported_at) AS exported_at, count(*) AS copies
FROM commit_exports GROUP BY 1
