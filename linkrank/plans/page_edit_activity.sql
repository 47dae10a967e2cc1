-- Edit activity per title over distinct revisions.
WITH r AS (SELECT DISTINCT ON (rev_id) * FROM revisions)
SELECT title, count(*) AS revisions, count(DISTINCT user_id) AS editors, count(*) FILTER (WHERE starts_with(username, 'ip:')) AS anonymous, count(*) FILTER (WHERE minor) AS minor, min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY title
