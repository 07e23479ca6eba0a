WITH sizes AS (
  SELECT commit, max(lines) AS size
  FROM (SELECT commit, coalesce((SELECT sum(coalesce(f.added, 0) + coalesce(f.deleted, 0)) FROM unnest(files) AS u(f)), 0)::BIGINT AS lines
        FROM commit_changes)
  GROUP BY commit
),
bridge AS (SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l)),
tagged AS (
  SELECT language, committer.time_sec AS t, strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, commit, coalesce(size, 0) AS size
  FROM repo_commits JOIN bridge USING (repo_name) LEFT JOIN sizes USING (commit)
),
gaps AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY language ORDER BY t NULLS FIRST, day NULLS FIRST, commit), 0) AS gap FROM tagged
)
SELECT language, day AS date_commit, sum(gap::DOUBLE * size) / nullif(sum(size), 0) AS avg_time, sum(size)::BIGINT AS lines
FROM gaps GROUP BY ALL
