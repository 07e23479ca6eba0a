WITH bridge AS (SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l)),
active AS (
  SELECT DISTINCT language, committer.email AS email, date_trunc('month', committer.date AT TIME ZONE 'UTC') AS m
  FROM repo_commits JOIN bridge USING (repo_name)
  WHERE language IS NOT NULL AND committer.email IS NOT NULL AND committer.date IS NOT NULL
),
known AS (
  SELECT a.language, a.m, a.email,
         EXISTS (FROM active b WHERE b.language = a.language AND b.email = a.email AND b.m < a.m) AS before,
         EXISTS (FROM active b WHERE b.language = a.language AND b.email = a.email AND b.m = a.m - INTERVAL 1 MONTH) AS last_month
  FROM active a
),
gone AS (
  SELECT language, m + INTERVAL 1 MONTH AS m, count(*) AS gone FROM active a
  WHERE NOT EXISTS (FROM active b WHERE b.language = a.language AND b.email = a.email AND b.m = a.m + INTERVAL 1 MONTH) GROUP BY ALL
)
SELECT language, strftime(m, '%Y-%m') AS month, count(*) AS active, count(*) FILTER (WHERE NOT before) AS newcomers,
       count(*) FILTER (WHERE last_month) AS stayed, count(*) FILTER (WHERE before AND NOT last_month) AS returned, coalesce(any_value(gone), 0) AS gone
FROM known LEFT JOIN gone USING (language, m) GROUP BY language, m
