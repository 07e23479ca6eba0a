WITH commits AS (
  SELECT commit, repo_name, parent, committer.email AS email, committer.time_sec AS time_sec, committer.date AS date,
         committer.tz_offset AS tz_offset, author.time_sec AS author_sec,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM repo_commits),
lagged AS (
  SELECT *, lag(time_sec) OVER (PARTITION BY repo_name ORDER BY time_sec NULLS FIRST, date_commit NULLS FIRST) AS prev
  FROM commits WHERE repo_name IS NOT NULL)
SELECT repo_name, date_commit, avg(coalesce(time_sec - prev, 0))::DOUBLE AS avg_time, count(*) AS commits FROM lagged GROUP BY 1, 2
