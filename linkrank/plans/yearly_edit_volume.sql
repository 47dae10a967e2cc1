-- Edit volume per UTC calendar year over distinct revisions.
WITH r AS (SELECT DISTINCT ON (rev_id) * FROM revisions WHERE ts IS NOT NULL)
SELECT year(ts)::INTEGER AS year, count(*) AS revisions, count(DISTINCT title) AS pages, count(DISTINCT user_id) AS editors, count(*) FILTER (WHERE starts_with(username, 'ip:')) AS anonymous FROM r GROUP BY 1
