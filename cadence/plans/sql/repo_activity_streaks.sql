WITH d AS (
  SELECT DISTINCT repo_name, CAST(committer.date AT TIME ZONE 'UTC' AS DATE) AS d FROM repo_commits
  WHERE repo_name IS NOT NULL AND committer.date IS NOT NULL),
i AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY repo_name ORDER BY d) AS INTEGER) AS grp FROM d),
runs AS (SELECT repo_name, grp, count(*) AS len, min(d) AS start FROM i GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY len DESC, start) AS r, sum(len) OVER (PARTITION BY repo_name) AS active FROM runs)
SELECT repo_name, CAST(active AS INTEGER) AS active_days, CAST(len AS INTEGER) AS longest_streak, strftime(start, '%Y-%m-%d') AS streak_start
FROM ranked WHERE r = 1
