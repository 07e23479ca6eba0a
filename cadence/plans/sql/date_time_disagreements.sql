SELECT commit, repo_name, committer.time_sec AS time_sec, committer.date AS date,
       CAST(floor(epoch_us(committer.date) / 1000000) AS BIGINT) - committer.time_sec AS diff_sec
FROM repo_commits
WHERE committer.time_sec IS NOT NULL AND committer.date IS NOT NULL AND epoch_us(committer.date) <> committer.time_sec * 1000000
