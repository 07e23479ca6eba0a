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
per AS (SELECT language, CAST(date_commit AS DATE) AS d, sum(coalesce(time_sec - prev, 0)) AS gap_sum, count(*) AS rows
        FROM lagged WHERE language IS NOT NULL AND date_commit IS NOT NULL GROUP BY 1, 2)
SELECT a.language, strftime(a.d, '%Y-%m-%d') AS date_commit, (sum(b.gap_sum) / sum(b.rows))::DOUBLE AS avg_time_7d, sum(b.rows) AS rows_7d
FROM per a JOIN per b ON a.language = b.language AND b.d BETWEEN a.d - 6 AND a.d GROUP BY a.language, a.d
