-- The four profiles' scores after 10 rounds, side by side.
WITH rq AS (
  SELECT * FROM (VALUES (0, 'latest', 10, NULL, TIMESTAMP '2007-12-03 12:12:12'), (1, 'as_of', 10, NULL, TIMESTAMP '2007-12-03 12:12:12'),
                        (2, 'as_of_pruned', 10, NULL, TIMESTAMP '2007-12-03 12:12:12'), (3, 'as_of_first_link', 10, NULL, TIMESTAMP '2007-12-03 12:12:12'))
  t(g, profile, iterations, top_k, c)
),
snap AS (
  SELECT q.g, s.title, s.main FROM (SELECT title, main FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1) s, rq q
  WHERE q.profile = 'latest'
  UNION ALL
  SELECT q.g, r.title, r.main FROM revisions r JOIN rq q ON r.ts < q.c WHERE r.ts IS NOT NULL AND q.profile <> 'latest'
  QUALIFY row_number() OVER (PARTITION BY q.g, r.title ORDER BY r.ts DESC, r.rev_id DESC) = 1
),
usable AS (SELECT g, title, list_filter(main, lambda x: x IS NOT NULL AND x <> '') AS links FROM snap),
links AS (
  SELECT u.g, u.title AS src, l.dst FROM usable u JOIN rq q ON q.g = u.g, unnest(u.links) AS l(dst) WHERE q.profile = 'latest'
  UNION ALL
  SELECT DISTINCT u.g, u.title AS src, l.dst FROM usable u JOIN rq q ON q.g = u.g, unnest(u.links) AS l(dst)
  WHERE q.profile IN ('as_of', 'as_of_pruned') AND l.dst <> u.title
  UNION ALL
  SELECT DISTINCT u.g, u.links[1] AS src, l.dst FROM usable u JOIN rq q ON q.g = u.g, unnest(u.links) AS l(dst)
  WHERE q.profile = 'as_of_first_link' AND len(u.links) > 0 AND l.dst <> u.links[1]
), edges AS MATERIALIZED (
  SELECT g, src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY g, src) AS w FROM links
), vertices AS (
  SELECT s.g, s.title FROM snap s JOIN rq q ON q.g = s.g WHERE q.profile <> 'as_of_first_link'
  UNION SELECT g, dst FROM links
  UNION SELECT l.g, l.src FROM links l JOIN rq q ON q.g = l.g WHERE q.profile = 'as_of_first_link'
), vp AS MATERIALIZED (
  SELECT v.g, v.title, q.profile IN ('as_of_pruned', 'as_of_first_link') AS prune FROM vertices v JOIN rq q ON q.g = v.g
),
r0 AS (SELECT g, title, 1.0::DOUBLE AS score FROM vp),
r1 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r0 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL),
r2 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r1 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL),
r3 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r2 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL),
r4 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r3 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL),
r5 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL),
r6 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r5 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL),
r7 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r6 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL),
r8 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r7 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL),
r9 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r8 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL),
r10 AS MATERIALIZED (SELECT v.g, v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vp v LEFT JOIN (SELECT e.g, e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r9 p ON e.g = p.g AND e.src = p.title GROUP BY ALL) i ON v.g = i.g AND v.title = i.title WHERE NOT v.prune OR i.inflow IS NOT NULL)
SELECT title, max(score) FILTER (WHERE g = 0) AS latest, max(score) FILTER (WHERE g = 1) AS as_of,
       max(score) FILTER (WHERE g = 2) AS as_of_pruned, max(score) FILTER (WHERE g = 3) AS as_of_first_link
FROM r10 GROUP BY title
