SELECT repo_name, max(committer.time_sec) AS last_sec,
       CAST(floor((1467331200 - max(committer.time_sec)) / 86400) AS INTEGER) AS idle_days
FROM repo_commits WHERE repo_name IS NOT NULL AND committer.time_sec IS NOT NULL
GROUP BY 1 HAVING floor((1467331200 - max(committer.time_sec)) / 86400) >= 180
