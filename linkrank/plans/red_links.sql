-- Current link targets that are no revision's title.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1), l AS (SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> '')
SELECT dst AS title, count(DISTINCT src) AS linking_pages, count(*) AS occurrences FROM l WHERE NOT EXISTS (SELECT 1 FROM revisions r WHERE r.title = l.dst) GROUP BY dst
