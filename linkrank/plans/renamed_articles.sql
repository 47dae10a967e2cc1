-- Article ids carrying two or more titles, with the earliest one.
SELECT article_id, list_sort(list(DISTINCT title)) AS titles, first(title ORDER BY ts, rev_id) FILTER (WHERE ts IS NOT NULL) AS first_title FROM revisions GROUP BY article_id HAVING count(DISTINCT title) >= 2
