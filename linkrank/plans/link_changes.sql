-- Links added and removed by each revision against the previous one of its title.
WITH r AS (SELECT DISTINCT ON (rev_id) rev_id, title, ts, list_distinct(list_filter(coalesce(main, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '')) AS links FROM revisions WHERE ts IS NOT NULL),
p AS (SELECT *, coalesce(lag(links) OVER (PARTITION BY title ORDER BY ts, rev_id), []::VARCHAR[]) AS prev FROM r)
SELECT rev_id, title, len(list_filter(links, lambda x: NOT list_contains(prev, x)))::BIGINT AS added, len(list_filter(prev, lambda x: NOT list_contains(links, x)))::BIGINT AS removed FROM p
