-- Per title the latest revision strictly before 2007-12-03T12:12:12Z, ties to the higher rev_id.
SELECT title, article_id, rev_id, ts, main FROM (SELECT * FROM revisions WHERE ts IS NOT NULL AND ts < TIMESTAMP '2007-12-03 12:12:12' QUALIFY row_number() OVER (PARTITION BY title ORDER BY ts DESC, rev_id DESC) = 1)
