-- Current vertices whose titles differ only by case.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1), l AS (SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> ''), v AS (SELECT title FROM snap UNION SELECT dst FROM l)
SELECT lower(title) AS folded, list_sort(list(title)) AS titles FROM v GROUP BY lower(title) HAVING count(*) >= 2
