SELECT commit, count(DISTINCT repo_name) AS repos FROM repo_commits WHERE repo_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT repo_name) >= 2
