-- Current pages no other current page links to.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1), l AS (SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> '')
SELECT s.title, s.article_id, s.rev_id FROM snap s WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.dst = s.title AND l.src <> s.title)
