-- Titles carried by two or more article ids.
SELECT title, list_sort(list(DISTINCT article_id)) AS article_ids, count(DISTINCT rev_id) AS revisions FROM revisions GROUP BY title HAVING count(DISTINCT article_id) >= 2
