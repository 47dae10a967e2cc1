-- For each page and target, the unbroken runs of revisions that have the link.
WITH picked AS (
  SELECT title, ts, main FROM revisions WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title, ts ORDER BY rev_id DESC) = 1
), versions AS (
  SELECT title, ts, coalesce(main, []) AS main, lead(ts) OVER w AS next_ts, row_number() OVER w AS n
  FROM picked WINDOW w AS (PARTITION BY title ORDER BY ts)
), links AS (
  SELECT DISTINCT v.title AS src, l.dst, ts, next_ts, n FROM versions v, unnest(v.main) AS l(dst)
  WHERE l.dst IS NOT NULL AND l.dst <> '' AND l.dst <> v.title
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY src, dst ORDER BY n) AS run FROM links
)
SELECT src, dst, min(ts) AS valid_from, CASE WHEN bool_or(next_ts IS NULL) THEN NULL ELSE max(next_ts) END AS valid_to
FROM runs GROUP BY src, dst, run
