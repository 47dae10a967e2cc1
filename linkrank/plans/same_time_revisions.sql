-- (title, ts) pairs with two or more distinct revisions.
SELECT title, ts, list_sort(list(DISTINCT rev_id)) AS rev_ids FROM revisions WHERE ts IS NOT NULL GROUP BY title, ts HAVING count(DISTINCT rev_id) >= 2
