-- Sorted distinct non-self targets per page of the 2007-12-03T12:12:12Z graph.
WITH snap AS (SELECT * FROM revisions WHERE ts IS NOT NULL AND ts < TIMESTAMP '2007-12-03 12:12:12' QUALIFY row_number() OVER (PARTITION BY title ORDER BY ts DESC, rev_id DESC) = 1), l AS (SELECT DISTINCT * FROM (SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> '') WHERE dst <> src)
SELECT src, list_sort(list(dst)) AS links FROM l GROUP BY src
