WITH elements AS (
  SELECT repo_name, l.name AS language, l.bytes AS bytes FROM repo_languages, unnest(language) AS u(l)),
per AS (SELECT repo_name, language, sum(bytes) AS bytes FROM elements WHERE language IS NOT NULL AND bytes IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY bytes DESC, language) AS r FROM per)
SELECT repo_name, language, CAST(bytes AS BIGINT) AS bytes FROM ranked WHERE r = 1
