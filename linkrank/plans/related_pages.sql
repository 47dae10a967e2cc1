-- For every linked page, the 10 pages most strongly linked together with it.
WITH snap AS (
  SELECT title, main FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1
), links AS MATERIALIZED (
  SELECT DISTINCT s.title AS src, l.dst FROM snap s, unnest(s.main) AS l(dst) WHERE l.dst IS NOT NULL AND l.dst <> '' AND l.dst <> s.title
), linkers AS (SELECT dst, count(*) AS n FROM links GROUP BY dst),
pairs AS (SELECT a.dst AS title, b.dst AS related, count(*) AS together FROM links a JOIN links b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL),
scored AS (
  SELECT title, related, together, together / (x.n + y.n - together) AS similarity
  FROM pairs JOIN linkers x ON x.dst = title JOIN linkers y ON y.dst = related
)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY similarity DESC, related)::INT AS position, related, together, similarity
FROM scored QUALIFY position <= 10
