-- Merged history ranked for 10 rounds from the saved state's scores.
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
),
incoming AS (
  SELECT article_id, rev_id, title, ts, username, user_id, category, image, main, talk, user_page, user_talk, other, external, template, comment, minor, word_count FROM typed QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY dump_file DESC, record_no DESC) = 1
),
merged AS (
  SELECT article_id, rev_id, title, ts, username, user_id, category, image, main, talk, user_page, user_talk, other, external, template, comment, minor, word_count FROM incoming
  UNION ALL
  SELECT article_id, rev_id, title, ts, username, user_id, category, image, main, talk, user_page, user_talk, other, external, template, comment, minor, word_count FROM (SELECT DISTINCT ON (rev_id) * FROM revisions) s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.rev_id = s.rev_id)
),
l AS (
  SELECT state_file, line_no, line, strpos(line, chr(9)) AS tab FROM state_lines
), p AS (
  SELECT state_file, line_no, substr(line, 1, tab - 1) AS title,
         CASE WHEN trim(substr(line, tab + 1), ' ') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(trim(substr(line, tab + 1), ' '), ' +') END AS toks
  FROM l WHERE tab > 1
), usable AS (
  SELECT state_file, line_no, title, TRY_CAST(toks[1] AS DOUBLE) AS score, toks[2:] AS links FROM p
  WHERE regexp_full_match(toks[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(toks[1] AS DOUBLE))
), saved AS (
  SELECT title, score, links FROM usable QUALIFY row_number() OVER (PARTITION BY title ORDER BY state_file DESC, line_no DESC) = 1
),
snap AS (SELECT * FROM merged QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1),
links AS (
  SELECT s.title AS src, u.dst FROM snap s, unnest(s.main) AS u(dst) WHERE u.dst IS NOT NULL AND u.dst <> ''
), edges AS MATERIALIZED (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM links
), vertices AS MATERIALIZED (
  SELECT title FROM snap UNION SELECT dst FROM links
),
r0 AS (SELECT v.title, coalesce(s.score, 1.0::DOUBLE) AS score FROM vertices v LEFT JOIN saved s USING (title)),
r1 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r0 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r2 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r1 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r3 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r2 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r4 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r3 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r5 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r6 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r5 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r7 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r6 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r8 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r7 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r9 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r8 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title),
r10 AS MATERIALIZED (SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0) AS score
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r9 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title)
SELECT title, score FROM r10
