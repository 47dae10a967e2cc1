-- Revision ids stored in several rows, with their distinct versions.
WITH v AS (SELECT article_id, rev_id, title, ts, username, user_id, category, image, main, talk, user_page, user_talk, other, external, template, comment, minor, word_count, count(*) AS n FROM revisions GROUP BY ALL)
SELECT rev_id, sum(n)::BIGINT AS copies, count(*) AS distinct_versions FROM v GROUP BY rev_id HAVING sum(n) >= 2
