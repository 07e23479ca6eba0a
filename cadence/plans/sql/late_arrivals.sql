SELECT commit, repo_name, committer.date AS date, fetched_at,
       CAST(floor((epoch_us(fetched_at) - epoch_us(committer.date)) / 86400000000) AS INTEGER) AS days_late
FROM repo_commits
WHERE committer.date IS NOT NULL AND epoch_us(fetched_at) - epoch_us(committer.date) > 2592000000000
