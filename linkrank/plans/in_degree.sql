-- Distinct other linking pages and link occurrences for every current vertex.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1), l AS (SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> ''), v AS (SELECT title FROM snap UNION SELECT dst FROM l)
SELECT v.title, count(DISTINCT l.src) FILTER (WHERE l.src <> l.dst) AS linking_pages, count(l.dst) AS occurrences FROM v LEFT JOIN l ON l.dst = v.title GROUP BY v.title
