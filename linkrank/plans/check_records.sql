-- Verdict for every export record, numbered per file.
WITH files AS (
  SELECT dump_file, string_agg(value, '' ORDER BY byte_offset) AS text FROM dump_records GROUP BY dump_file
), pieces AS (
  SELECT dump_file, list_filter(list_transform(regexp_split_to_array(replace(text, chr(13), ''), '\n\n+'), lambda r: trim(r, chr(10))), lambda r: r <> '') AS rs FROM files
), numbered AS (
  SELECT dump_file, generate_subscripts(rs, 1)::BIGINT AS record_no, unnest(rs) AS record FROM pieces
), tok AS (
  SELECT *, string_split(record, chr(10)) AS lines,
         list_transform(string_split(record, chr(10)), lambda l: CASE WHEN trim(l, ' ') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(trim(l, ' '), ' +') END) AS toks
  FROM numbered
), checked AS (
  SELECT *, CASE
    WHEN len(lines) <> 13 THEN format('has {} lines, expected 13', len(lines))
    WHEN list_position(list_transform(range(1, 14), lambda i: coalesce(toks[i][1], '') = ['REVISION', 'CATEGORY', 'IMAGE', 'MAIN', 'TALK', 'USER', 'USER_TALK', 'OTHER', 'EXTERNAL', 'TEMPLATE', 'COMMENT', 'MINOR', 'TEXTDATA'][i]), false) IS NOT NULL THEN
      format('line {} is tagged ''{}'', expected {}', list_position(list_transform(range(1, 14), lambda i: coalesce(toks[i][1], '') = ['REVISION', 'CATEGORY', 'IMAGE', 'MAIN', 'TALK', 'USER', 'USER_TALK', 'OTHER', 'EXTERNAL', 'TEMPLATE', 'COMMENT', 'MINOR', 'TEXTDATA'][i]), false),
             coalesce(toks[list_position(list_transform(range(1, 14), lambda i: coalesce(toks[i][1], '') = ['REVISION', 'CATEGORY', 'IMAGE', 'MAIN', 'TALK', 'USER', 'USER_TALK', 'OTHER', 'EXTERNAL', 'TEMPLATE', 'COMMENT', 'MINOR', 'TEXTDATA'][i]), false)][1], ''),
             ['REVISION', 'CATEGORY', 'IMAGE', 'MAIN', 'TALK', 'USER', 'USER_TALK', 'OTHER', 'EXTERNAL', 'TEMPLATE', 'COMMENT', 'MINOR', 'TEXTDATA'][list_position(list_transform(range(1, 14), lambda i: coalesce(toks[i][1], '') = ['REVISION', 'CATEGORY', 'IMAGE', 'MAIN', 'TALK', 'USER', 'USER_TALK', 'OTHER', 'EXTERNAL', 'TEMPLATE', 'COMMENT', 'MINOR', 'TEXTDATA'][i]), false)])
    WHEN len(toks[1]) <> 7 THEN format('header has {} tokens, expected 7', len(toks[1]))
    WHEN NOT regexp_full_match(toks[1][2], '[+-]?[0-9]+') OR TRY_CAST(toks[1][2] AS BIGINT) IS NULL THEN 'article_id is not a 64-bit integer'
    WHEN NOT regexp_full_match(toks[1][3], '[+-]?[0-9]+') OR TRY_CAST(toks[1][3] AS BIGINT) IS NULL THEN 'rev_id is not a 64-bit integer'
    WHEN NOT regexp_full_match(toks[1][5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') OR try_strptime(toks[1][5], '%Y-%m-%dT%H:%M:%SZ') IS NULL THEN 'time is not a real yyyy-MM-ddTHH:mm:ssZ'
    WHEN len(toks[12]) <> 2 OR toks[12][2] NOT IN ('0', '1') THEN 'MINOR is not 0 or 1'
    WHEN len(toks[13]) <> 2 OR NOT regexp_full_match(toks[13][2], '[0-9]+') OR TRY_CAST(toks[13][2] AS BIGINT) IS NULL THEN 'TEXTDATA is not a non-negative integer'
  END AS reason
  FROM tok
), typed AS (
  SELECT dump_file, record_no,
         TRY_CAST(toks[1][2] AS BIGINT) AS article_id, TRY_CAST(toks[1][3] AS BIGINT) AS rev_id, toks[1][4] AS title,
         strptime(toks[1][5], '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AS ts, toks[1][6] AS username, toks[1][7] AS user_id,
         toks[2][2:] AS category, toks[3][2:] AS image, toks[4][2:] AS main, toks[5][2:] AS talk, toks[6][2:] AS user_page,
         toks[7][2:] AS user_talk, toks[8][2:] AS other, toks[9][2:] AS external, toks[10][2:] AS template,
         CASE WHEN regexp_matches(lines[11], '^ *COMMENT ') THEN regexp_extract(lines[11], '^ *COMMENT (.*)$', 1) END AS comment,
         toks[12][2] = '1' AS minor, TRY_CAST(toks[13][2] AS BIGINT) AS word_count
  FROM checked WHERE reason IS NULL
)
SELECT dump_file, record_no, reason IS NULL AS valid, reason FROM checked
