-- Linked titles without a revision before each year start 2002-2027.
WITH cutoffs AS (SELECT * FROM (VALUES (0, TIMESTAMP '2002-01-01 00:00:00'), (1, TIMESTAMP '2003-01-01 00:00:00'), (2, TIMESTAMP '2004-01-01 00:00:00'), (3, TIMESTAMP '2005-01-01 00:00:00'), (4, TIMESTAMP '2006-01-01 00:00:00'), (5, TIMESTAMP '2007-01-01 00:00:00'), (6, TIMESTAMP '2008-01-01 00:00:00'), (7, TIMESTAMP '2009-01-01 00:00:00'), (8, TIMESTAMP '2010-01-01 00:00:00'), (9, TIMESTAMP '2011-01-01 00:00:00'), (10, TIMESTAMP '2012-01-01 00:00:00'), (11, TIMESTAMP '2013-01-01 00:00:00'), (12, TIMESTAMP '2014-01-01 00:00:00'), (13, TIMESTAMP '2015-01-01 00:00:00'), (14, TIMESTAMP '2016-01-01 00:00:00'), (15, TIMESTAMP '2017-01-01 00:00:00'), (16, TIMESTAMP '2018-01-01 00:00:00'), (17, TIMESTAMP '2019-01-01 00:00:00'), (18, TIMESTAMP '2020-01-01 00:00:00'), (19, TIMESTAMP '2021-01-01 00:00:00'), (20, TIMESTAMP '2022-01-01 00:00:00'), (21, TIMESTAMP '2023-01-01 00:00:00'), (22, TIMESTAMP '2024-01-01 00:00:00'), (23, TIMESTAMP '2025-01-01 00:00:00'), (24, TIMESTAMP '2026-01-01 00:00:00'), (25, TIMESTAMP '2027-01-01 00:00:00')) t(g, cutoff)),
snap AS (
  SELECT c.g, r.title, r.main FROM revisions r JOIN cutoffs c ON r.ts < c.cutoff WHERE r.ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.g, r.title ORDER BY r.ts DESC, r.rev_id DESC) = 1
),
links AS (
  SELECT DISTINCT s.g, s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> '' AND u.dst <> s.title
)
SELECT DISTINCT (l.g + 2002)::INTEGER AS year, l.dst AS title FROM links l
WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.g = l.g AND s.title = l.dst)
