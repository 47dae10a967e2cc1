-- Scores after 15 rounds in which only the largest category's pages get the base score.
WITH snap AS (
  SELECT title, main, category FROM revisions
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1
), links AS (
  SELECT s.title AS src, l.dst FROM snap s, unnest(s.main) AS l(dst)
  WHERE l.dst IS NOT NULL AND l.dst <> ''
), edges AS MATERIALIZED (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM links
), members AS MATERIALIZED (
  SELECT DISTINCT s.title, c.category FROM snap s, unnest(s.category) AS c(category) WHERE c.category IS NOT NULL AND c.category <> ''
), topic AS MATERIALIZED (
  SELECT category FROM members GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
), vertices AS MATERIALIZED (
  SELECT u.title, CASE WHEN m.title IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE AS member
  FROM (SELECT title FROM snap UNION SELECT dst FROM links) u
  LEFT JOIN (SELECT title FROM members WHERE category = (SELECT category FROM topic)) m ON u.title = m.title
),
r0 AS (SELECT title, member AS score FROM vertices),
r1 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r0 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r2 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r1 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r3 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r2 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r4 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r3 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r5 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r6 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r5 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r7 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r6 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r8 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r7 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r9 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r8 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r10 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r9 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r11 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r10 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r12 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r11 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r13 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r12 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r14 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r13 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r15 AS (SELECT v.title, 0.15::DOUBLE * v.member + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r14 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title)
SELECT t.category, r.title, r.score FROM r15 r, topic t
