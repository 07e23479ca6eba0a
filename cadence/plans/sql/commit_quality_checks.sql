WITH c AS (SELECT commit, repo_name, committer, committer.time_sec AS t, committer.date AS d FROM repo_commits),
known AS (SELECT DISTINCT repo_name FROM repo_languages)
SELECT commit, repo_name, 'null_repo' AS rule FROM c WHERE repo_name IS NULL
UNION ALL SELECT commit, repo_name, 'null_committer' FROM c WHERE committer IS NULL
UNION ALL SELECT commit, repo_name, 'null_time' FROM c WHERE committer IS NOT NULL AND t IS NULL
UNION ALL SELECT commit, repo_name, 'null_date' FROM c WHERE committer IS NOT NULL AND d IS NULL
UNION ALL SELECT commit, repo_name, 'epoch_time' FROM c WHERE t = 0
UNION ALL SELECT commit, repo_name, 'date_mismatch' FROM c WHERE t IS NOT NULL AND d IS NOT NULL AND epoch_us(d) <> t * 1000000
UNION ALL SELECT commit, repo_name, 'unknown_repo' FROM c WHERE repo_name IS NOT NULL AND repo_name NOT IN (SELECT repo_name FROM known)
