WITH language_lines AS (
  SELECT commit, language, max(lines) AS lines
  FROM (SELECT commit, row, f.language AS language, sum(coalesce(f.added, 0) + coalesce(f.deleted, 0))::BIGINT AS lines
        FROM (SELECT commit, files, row_number() OVER () AS row FROM commit_changes), unnest(files) AS u(f)
        WHERE f.language IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
times AS (SELECT commit, max(committer.time_sec) AS t FROM repo_commits GROUP BY commit HAVING t IS NOT NULL),
gaps AS (
  SELECT language, strftime(make_timestamp(t * 1000000), '%Y-%m-%d') AS date_commit, lines,
         coalesce(t - lag(t) OVER (PARTITION BY language ORDER BY t), 0) AS gap
  FROM times JOIN language_lines USING (commit)
)
SELECT language, date_commit, avg(gap) AS avg_time, count(*) AS commits, sum(lines)::BIGINT AS lines FROM gaps GROUP BY ALL
