-- Per title the revision with the highest rev_id.
SELECT title, article_id, rev_id, ts, main FROM (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1)
