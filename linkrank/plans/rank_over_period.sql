-- Scores after 10 rounds in which each link counts by how long it stood from 2015 to 2019.
WITH picked AS (
  SELECT title, ts, coalesce(main, []) AS main FROM revisions WHERE ts < TIMESTAMP '2020-01-01'
  QUALIFY row_number() OVER (PARTITION BY title, ts ORDER BY rev_id DESC) = 1
), versions AS (
  SELECT title, list_distinct(list_filter(main, lambda x: x IS NOT NULL AND x <> '' AND x <> title)) AS links,
    greatest(ts, TIMESTAMP '2015-01-01') AS begins,
    coalesce(lead(ts) OVER (PARTITION BY title ORDER BY ts), TIMESTAMP '2020-01-01') AS ends
  FROM picked
), standing AS (
  SELECT title, links, epoch(ends) - epoch(begins) AS seconds FROM versions WHERE ends > begins
), times AS (SELECT title, sum(seconds) AS total FROM standing GROUP BY title
), edges AS MATERIALIZED (
  SELECT s.title AS src, l.dst, sum(seconds / len(links)) / any_value(total) AS w
  FROM standing s JOIN times t ON s.title = t.title, unnest(s.links) AS l(dst) GROUP BY s.title, l.dst
), vertices AS MATERIALIZED (
  SELECT title FROM times UNION SELECT dst FROM edges
),
r0 AS (SELECT title, 1.0::DOUBLE AS score FROM vertices),
r1 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r0 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r2 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r1 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r3 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r2 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r4 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r3 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r5 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r6 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r5 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r7 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r6 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r8 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r7 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r9 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r8 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title),
r10 AS (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r9 p ON e.src = p.title GROUP BY e.dst) i ON v.title = i.title)
SELECT title, score FROM r10
