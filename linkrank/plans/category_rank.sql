-- Current scores per category: member count, total and best page.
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
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r6 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r5 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r7 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r6 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r8 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r7 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r9 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r8 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r10 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r9 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r11 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r10 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r12 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r11 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r13 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r12 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r14 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r13 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r15 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r14 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
members AS (SELECT DISTINCT s.title, u.c AS category FROM snap s, unnest(s.category) AS u(c) WHERE u.c IS NOT NULL AND u.c <> '')
SELECT category, count(*) AS pages, sum(score) AS total_score, first(m.title ORDER BY round(score, 9) DESC, m.title) AS top_title
FROM members m JOIN r15 USING (title) GROUP BY category
