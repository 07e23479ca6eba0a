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
d AS (SELECT language, time_sec - author_sec AS delay FROM tagged WHERE language IS NOT NULL AND author_sec IS NOT NULL AND time_sec IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY language ORDER BY delay) AS rn, count(*) OVER (PARTITION BY language) AS n FROM d)
SELECT language, count(*) AS rows, (count(*) FILTER (WHERE delay > 0)) / count(*) AS delayed_share,
       min(delay) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_delay
FROM r GROUP BY 1
