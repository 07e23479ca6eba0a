SELECT commit, strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit FROM repo_commits
