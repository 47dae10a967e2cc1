-- Current-graph scores after every round 0 to 5.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1),
links AS (
  SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> ''
), edges AS MATERIALIZED (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM links
), vertices AS MATERIALIZED (
  SELECT title FROM snap UNION SELECT dst FROM links
),
r0 AS (SELECT title, 1.0::DOUBLE AS score FROM vertices),
r1 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r0 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r2 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r1 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r3 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r2 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r4 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r3 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r5 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title)
SELECT 0::INTEGER AS iteration, title, score FROM r0
UNION ALL
SELECT 1::INTEGER AS iteration, title, score FROM r1
UNION ALL
SELECT 2::INTEGER AS iteration, title, score FROM r2
UNION ALL
SELECT 3::INTEGER AS iteration, title, score FROM r3
UNION ALL
SELECT 4::INTEGER AS iteration, title, score FROM r4
UNION ALL
SELECT 5::INTEGER AS iteration, title, score FROM r5
