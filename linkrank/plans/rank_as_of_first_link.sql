-- Point-in-time scores with first-link edges and the pruning loop, 10 rounds.
WITH snap AS (
  SELECT title, main FROM revisions
  WHERE ts IS NOT NULL AND ts < TIMESTAMP '2007-12-03 12:12:12'
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY ts DESC, rev_id DESC) = 1
),
usable AS (
  SELECT s.title, list_filter(s.main, lambda x: x IS NOT NULL AND x <> '') AS links FROM snap s
), links AS (
  SELECT DISTINCT u.links[1] AS src, l.dst FROM usable u, unnest(u.links) AS l(dst)
  WHERE len(u.links) > 0 AND l.dst <> u.links[1]
), edges AS MATERIALIZED (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM links
), vertices AS MATERIALIZED (
  SELECT src AS title FROM links UNION SELECT dst FROM links
),
r0 AS (SELECT title, 1.0::DOUBLE AS score FROM vertices),
r1 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r0 p ON e.src = p.title GROUP BY e.dst)),
r2 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r1 p ON e.src = p.title GROUP BY e.dst)),
r3 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r2 p ON e.src = p.title GROUP BY e.dst)),
r4 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r3 p ON e.src = p.title GROUP BY e.dst)),
r5 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.src = p.title GROUP BY e.dst)),
r6 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r5 p ON e.src = p.title GROUP BY e.dst)),
r7 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r6 p ON e.src = p.title GROUP BY e.dst)),
r8 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r7 p ON e.src = p.title GROUP BY e.dst)),
r9 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r8 p ON e.src = p.title GROUP BY e.dst)),
r10 AS (SELECT title, 0.15::DOUBLE + 0.85::DOUBLE * inflow AS score FROM (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r9 p ON e.src = p.title GROUP BY e.dst))
SELECT title, score FROM r10
