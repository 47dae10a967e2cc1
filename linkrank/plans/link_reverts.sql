-- Revisions whose links equal those of an earlier revision of the page, but not of the one just before.
WITH versions AS (
  SELECT DISTINCT rev_id, title, ts, list_sort(list_distinct(list_filter(coalesce(main, []), lambda x: x IS NOT NULL AND x <> ''))) AS links
  FROM revisions WHERE ts IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY ts, rev_id) AS n FROM versions
), paired AS (
  SELECT *, lag(n) OVER same AS before, lag(rev_id) OVER same AS restored_rev_id
  FROM numbered WHERE len(links) > 0 WINDOW same AS (PARTITION BY title, links ORDER BY n)
)
SELECT rev_id, title, restored_rev_id, n - before - 1 AS undone FROM paired WHERE n - before > 1
