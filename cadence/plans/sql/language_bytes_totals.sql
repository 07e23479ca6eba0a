WITH elements AS (
  SELECT repo_name, l.name AS language, l.bytes AS bytes FROM repo_languages, unnest(language) AS u(l))
SELECT language, count(DISTINCT repo_name) AS repos, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM elements WHERE language IS NOT NULL GROUP BY 1
