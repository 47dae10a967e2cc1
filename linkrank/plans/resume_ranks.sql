-- Five more rounds from the saved state's scores on the graph it carries.
WITH l AS (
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
snap AS (SELECT title, links AS main FROM saved),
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
  FROM vertices v LEFT JOIN (SELECT e.dst AS title, sum(p.score * e.w) AS inflow FROM edges e JOIN r4 p ON e.src = p.title GROUP BY ALL) i ON v.title = i.title)
SELECT title, score FROM r5
