-- Distinct current links with their occurrence counts.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1), l AS (SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> '')
SELECT src, dst, count(*) AS occurrences FROM l GROUP BY src, dst
