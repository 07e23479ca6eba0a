SELECT CAST(row_number() OVER (ORDER BY commit, repo_name NULLS FIRST) AS INTEGER) AS rank, commit, repo_name
FROM repo_commits ORDER BY rank LIMIT 100
