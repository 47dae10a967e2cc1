-- Link occurrences and distinct non-self targets of every current page.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1), u AS (SELECT title, list_filter(coalesce(main, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '') AS links FROM snap)
SELECT title, len(links)::BIGINT AS occurrences, len(list_distinct(list_filter(links, lambda x: x <> title)))::BIGINT AS distinct_targets FROM u
