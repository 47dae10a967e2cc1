-- Links present in only one of the 2015-01-01 and 2020-01-01 graphs.
WITH cutoffs AS (SELECT * FROM (VALUES (0, TIMESTAMP '2015-01-01 00:00:00'), (1, TIMESTAMP '2020-01-01 00:00:00')) t(g, cutoff)),
snap AS (
  SELECT c.g, r.title, r.main FROM revisions r JOIN cutoffs c ON r.ts < c.cutoff WHERE r.ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.g, r.title ORDER BY r.ts DESC, r.rev_id DESC) = 1
),
links AS (
  SELECT DISTINCT s.g, s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> '' AND u.dst <> s.title
), edges AS MATERIALIZED (
  SELECT g, src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY g, src) AS w FROM links
), vertices AS MATERIALIZED (
  SELECT g, title FROM snap UNION SELECT g, dst FROM links
)
SELECT src, dst, CASE WHEN max(g) = 1 THEN 'added' ELSE 'removed' END AS change FROM links GROUP BY src, dst HAVING count(*) = 1
