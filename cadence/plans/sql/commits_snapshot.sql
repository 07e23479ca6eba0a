SELECT repo_name, committer.time_sec AS time_sec, committer.date AS date FROM repo_commits
