-- Distinct revisions per title and UTC day over rows with a time.
SELECT title, CAST(ts AS DATE) AS day, count(DISTINCT rev_id) AS revisions FROM revisions WHERE ts IS NOT NULL GROUP BY title, CAST(ts AS DATE)
