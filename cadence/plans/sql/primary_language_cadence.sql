WITH commits AS (
  SELECT commit, repo_name, parent, committer.email AS email, committer.time_sec AS time_sec, committer.date AS date,
         committer.tz_offset AS tz_offset, author.time_sec AS author_sec,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM repo_commits),
elements AS (
  SELECT repo_name, l.name AS language, l.bytes AS bytes FROM repo_languages, unnest(language) AS u(l)),
per AS (SELECT repo_name, language, sum(bytes) AS bytes FROM elements WHERE language IS NOT NULL AND bytes IS NOT NULL GROUP BY 1, 2),
bridge AS (SELECT repo_name, language FROM (SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY bytes DESC, language) AS r FROM per) WHERE r = 1),
tagged AS (
  SELECT c.*, b.language FROM commits c JOIN bridge b USING (repo_name)),
lagged AS (
  SELECT *, lag(time_sec) OVER (PARTITION BY language ORDER BY time_sec NULLS FIRST, date_commit NULLS FIRST) AS prev
  FROM tagged),
daily AS (
  SELECT language, date_commit, avg(coalesce(time_sec - prev, 0))::DOUBLE AS avg_time FROM lagged GROUP BY 1, 2)
SELECT * FROM daily
