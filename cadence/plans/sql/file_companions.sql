WITH touched AS (
  SELECT DISTINCT r.repo_name, r.commit, c.path
  FROM repo_commits r
  JOIN (SELECT commit, f.path AS path FROM commit_changes, unnest(files) AS u(f)) c USING (commit)
  WHERE r.repo_name IS NOT NULL AND c.path IS NOT NULL
),
changes AS (SELECT repo_name, path, count(*) AS changes FROM touched GROUP BY ALL),
pairs AS (
  SELECT a.repo_name, a.path, b.path AS companion, count(*) AS together
  FROM touched a JOIN touched b ON a.repo_name = b.repo_name AND a.commit = b.commit AND a.path <> b.path
  GROUP BY ALL
)
SELECT repo_name, path, companion, together, changes, together / changes AS share
FROM pairs JOIN changes USING (repo_name, path)
QUALIFY row_number() OVER (PARTITION BY repo_name, path ORDER BY together DESC, companion) = 1
