WITH rows AS (SELECT strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS load, repo_name FROM repo_commits),
firsts AS (SELECT load, count(*) AS new_repos FROM (SELECT repo_name, min(load) AS load FROM rows WHERE repo_name IS NOT NULL GROUP BY repo_name) GROUP BY load),
loads AS (SELECT load, count(*) AS rows FROM rows GROUP BY load)
SELECT load, rows, (sum(rows) OVER (ORDER BY load))::BIGINT AS total_rows, coalesce(new_repos, 0) AS new_repos
FROM loads LEFT JOIN firsts USING (load)
