WITH commits AS (
  SELECT commit, repo_name, parent, committer.email AS email, committer.time_sec AS time_sec, committer.date AS date,
         committer.tz_offset AS tz_offset, author.time_sec AS author_sec,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM repo_commits),
bridge AS (
  SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l)),
tagged AS (
  SELECT c.*, b.language FROM commits c JOIN bridge b USING (repo_name)),
lagged AS (
  SELECT *, lag(time_sec) OVER (PARTITION BY language ORDER BY time_sec NULLS FIRST, date_commit NULLS FIRST) AS prev
  FROM tagged),
daily AS (
  SELECT language, date_commit, avg(coalesce(time_sec - prev, 0))::DOUBLE AS avg_time FROM lagged GROUP BY 1, 2),
d AS (SELECT * FROM daily WHERE language IS NOT NULL AND date_commit IS NOT NULL),
s AS (SELECT language, count(*) AS days, avg(avg_time) AS m, stddev_pop(avg_time) AS sd FROM d GROUP BY 1)
SELECT d.language, d.date_commit, d.avg_time, (d.avg_time - s.m) / s.sd AS z
FROM d JOIN s USING (language) WHERE s.days >= 30 AND s.sd > 0 AND (d.avg_time - s.m) / s.sd > 3
