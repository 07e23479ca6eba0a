SELECT commit, repo_name, committer.time_sec AS time_sec, committer.date AS date, committer.tz_offset AS tz_offset FROM repo_commits
