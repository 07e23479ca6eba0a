WITH language_lines AS (
  SELECT commit, language, max(lines) AS lines
  FROM (SELECT commit, row, f.language AS language, sum(coalesce(f.added, 0) + coalesce(f.deleted, 0))::BIGINT AS lines
        FROM (SELECT commit, files, row_number() OVER () AS row FROM commit_changes), unnest(files) AS u(f)
        WHERE f.language IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
own AS (SELECT repo_name, commit, max(committer.time_sec) AS t FROM repo_commits WHERE repo_name IS NOT NULL GROUP BY ALL HAVING t IS NOT NULL),
yearly AS (
  SELECT repo_name, year(make_timestamp(t * 1000000))::INT AS year, language, sum(lines) AS lines
  FROM own JOIN language_lines USING (commit) GROUP BY ALL HAVING sum(lines) > 0
),
main AS (SELECT * FROM yearly QUALIFY row_number() OVER (PARTITION BY repo_name, year ORDER BY lines DESC, language) = 1),
moves AS (
  SELECT a.year, a.language AS from_language, b.language AS to_language, count(*) AS repos
  FROM main a JOIN main b ON a.repo_name = b.repo_name AND b.year = a.year + 1 GROUP BY ALL
)
SELECT *, repos / sum(repos) OVER (PARTITION BY year, from_language) AS share FROM moves
