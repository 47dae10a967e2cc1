-- For each revision and link, the linked page's latest revision strictly before it.
WITH dated AS (
  SELECT DISTINCT rev_id, title, ts, main FROM revisions WHERE ts IS NOT NULL
), links AS (
  SELECT DISTINCT d.rev_id, d.ts, l.link FROM dated d, unnest(d.main) AS l(link) WHERE l.link IS NOT NULL AND l.link <> ''
), versions AS (
  SELECT title, ts, max(rev_id) AS rev_id FROM dated GROUP BY title, ts
)
SELECT l.rev_id, l.link, v.rev_id AS target_rev_id, v.ts AS target_ts
FROM links l ASOF LEFT JOIN versions v ON v.title = l.link AND l.ts > v.ts
