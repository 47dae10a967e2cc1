-- Typed rows of every usable saved state line.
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
)
SELECT title, score, links FROM usable
