-- Sorted distinct other current pages linking to each title.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1), l AS (SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> '')
SELECT dst AS title, list_sort(list(DISTINCT src)) AS sources FROM l WHERE src <> dst GROUP BY dst
