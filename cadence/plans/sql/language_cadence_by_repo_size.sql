WITH bridge AS (
  SELECT repo_name, l.name AS language, l.bytes AS bytes FROM repo_languages, unnest(language) AS u(l)),
sizes AS (
  SELECT repo_name, CASE WHEN sum(bytes) >= 1000000 THEN 'large' WHEN sum(bytes) < 1000000 THEN 'small' END AS size_class
  FROM bridge GROUP BY repo_name),
tagged AS (
  SELECT b.language, s.size_class, c.committer.time_sec AS time_sec,
         strftime(c.committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit
  FROM repo_commits c JOIN bridge b USING (repo_name) JOIN sizes s USING (repo_name)),
lagged AS (
  SELECT *, lag(time_sec) OVER (
    PARTITION BY language, size_class ORDER BY time_sec NULLS FIRST, date_commit NULLS FIRST) AS prev
  FROM tagged)
SELECT language, size_class, date_commit, avg(coalesce(time_sec - prev, 0))::DOUBLE AS avg_time, count(*) AS rows
FROM lagged GROUP BY 1, 2, 3
