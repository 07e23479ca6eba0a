SELECT commit, repo_name, fetched_at, count(*) AS copies FROM repo_commits
GROUP BY commit, parent, author, committer, subject, message, repo_name, fetched_at HAVING count(*) >= 2
