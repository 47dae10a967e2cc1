-- The 100 titles linked most often over distinct revisions (exact counts).
WITH r AS (SELECT DISTINCT ON (rev_id) rev_id, main FROM revisions), t AS (SELECT u.t FROM r, unnest(r.main) AS u(t) WHERE u.t IS NOT NULL AND u.t <> '')
SELECT t AS title, count(*)::DOUBLE AS occurrences FROM t GROUP BY t ORDER BY occurrences DESC, title LIMIT 100
