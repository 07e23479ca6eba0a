WITH sizes AS (
  SELECT commit, max(lines) AS size
  FROM (SELECT commit, coalesce((SELECT sum(coalesce(f.added, 0) + coalesce(f.deleted, 0)) FROM unnest(files) AS u(f)), 0)::BIGINT AS lines
        FROM commit_changes)
  GROUP BY commit
),
own AS (SELECT repo_name, commit, min(author.email) AS email FROM repo_commits WHERE repo_name IS NOT NULL GROUP BY ALL HAVING email IS NOT NULL),
people AS (SELECT repo_name, email, sum(size) AS lines FROM own JOIN sizes USING (commit) GROUP BY ALL HAVING sum(size) > 0),
ranked AS (
  SELECT *, sum(lines) OVER (PARTITION BY repo_name) AS total,
         sum(lines) OVER (PARTITION BY repo_name ORDER BY lines DESC, email ROWS UNBOUNDED PRECEDING) AS reached,
         row_number() OVER (PARTITION BY repo_name ORDER BY lines DESC, email) AS place
  FROM people
)
SELECT repo_name, max(total)::BIGINT AS lines, count(*) AS authors, min(place) FILTER (WHERE 2 * reached > total) AS key_authors,
       max(lines) / max(total) AS top_share
FROM ranked GROUP BY repo_name
