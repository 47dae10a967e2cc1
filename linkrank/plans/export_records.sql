-- Every writable revision rendered as its 13-line export record.
WITH r AS (SELECT DISTINCT ON (rev_id) * FROM revisions),
writable AS (
  SELECT * FROM r
  WHERE ts IS NOT NULL AND username IS NOT NULL AND user_id IS NOT NULL
    AND NOT regexp_matches(title || username || user_id || coalesce(comment, ''), '[\r\n]')
    AND NOT regexp_matches(title, '\s') AND NOT regexp_matches(username, '\s') AND NOT regexp_matches(user_id, '\s')
    AND NOT coalesce(list_bool_or(list_transform(flatten([coalesce(category, []), coalesce(image, []), coalesce(main, []), coalesce(talk, []), coalesce(user_page, []), coalesce(user_talk, []), coalesce(other, []), coalesce(external, []), coalesce(template, [])]), lambda x: coalesce(regexp_matches(x, '\s'), false))), false)
)
SELECT rev_id, array_to_string([
    concat_ws(' ', 'REVISION', article_id::VARCHAR, rev_id::VARCHAR, title, strftime(ts, '%Y-%m-%dT%H:%M:%SZ'), username, user_id),
    CASE WHEN len(list_filter(coalesce(category, []), lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'CATEGORY' ELSE 'CATEGORY ' || array_to_string(list_filter(coalesce(category, []), lambda x: x IS NOT NULL AND x <> ''), ' ') END,
    CASE WHEN len(list_filter(coalesce(image, []), lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'IMAGE' ELSE 'IMAGE ' || array_to_string(list_filter(coalesce(image, []), lambda x: x IS NOT NULL AND x <> ''), ' ') END,
    CASE WHEN len(list_filter(coalesce(main, []), lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'MAIN' ELSE 'MAIN ' || array_to_string(list_filter(coalesce(main, []), lambda x: x IS NOT NULL AND x <> ''), ' ') END,
    CASE WHEN len(list_filter(coalesce(talk, []), lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'TALK' ELSE 'TALK ' || array_to_string(list_filter(coalesce(talk, []), lambda x: x IS NOT NULL AND x <> ''), ' ') END,
    CASE WHEN len(list_filter(coalesce(user_page, []), lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'USER' ELSE 'USER ' || array_to_string(list_filter(coalesce(user_page, []), lambda x: x IS NOT NULL AND x <> ''), ' ') END,
    CASE WHEN len(list_filter(coalesce(user_talk, []), lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'USER_TALK' ELSE 'USER_TALK ' || array_to_string(list_filter(coalesce(user_talk, []), lambda x: x IS NOT NULL AND x <> ''), ' ') END,
    CASE WHEN len(list_filter(coalesce(other, []), lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'OTHER' ELSE 'OTHER ' || array_to_string(list_filter(coalesce(other, []), lambda x: x IS NOT NULL AND x <> ''), ' ') END,
    CASE WHEN len(list_filter(coalesce(external, []), lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'EXTERNAL' ELSE 'EXTERNAL ' || array_to_string(list_filter(coalesce(external, []), lambda x: x IS NOT NULL AND x <> ''), ' ') END,
    CASE WHEN len(list_filter(coalesce(template, []), lambda x: x IS NOT NULL AND x <> '')) = 0 THEN 'TEMPLATE' ELSE 'TEMPLATE ' || array_to_string(list_filter(coalesce(template, []), lambda x: x IS NOT NULL AND x <> ''), ' ') END,
    CASE WHEN comment IS NULL THEN 'COMMENT' ELSE 'COMMENT ' || comment END,
    CASE WHEN minor THEN 'MINOR 1' ELSE 'MINOR 0' END,
    'TEXTDATA ' || word_count::VARCHAR
  ], chr(10)) AS record
FROM writable
