-- Point-in-time scores at 2015-01-01 and 2020-01-01 and their change.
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
),
r0 AS (SELECT g, title, 1.0::DOUBLE AS score FROM vertices),
r1 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r0 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title),
r2 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r1 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title),
r3 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r2 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title),
r4 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r3 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title),
r5 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title),
r6 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r5 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title),
r7 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r6 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title),
r8 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r7 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title),
r9 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r8 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title),
r10 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r9 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title)
SELECT title, max(score) FILTER (WHERE g = 0) AS score_2015, max(score) FILTER (WHERE g = 1) AS score_2020, score_2020 - score_2015 AS change FROM r10 GROUP BY title
