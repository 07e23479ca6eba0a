SELECT commit, committer.time_sec AS time_sec, subject FROM repo_commits
WHERE repo_name = 'corvalis/kernel' AND committer.time_sec >= 1420070400
