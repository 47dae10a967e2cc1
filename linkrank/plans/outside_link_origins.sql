-- For each address on a current page, the first revision of the unbroken run that has it and ends now.
WITH versions AS (
  SELECT DISTINCT rev_id, title, ts, username, user_id, coalesce(external, []) AS external FROM revisions WHERE ts IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY ts DESC, rev_id DESC) AS back FROM versions
), carried AS (
  SELECT DISTINCT v.title, u.url, back, rev_id, ts, username, user_id
  FROM numbered v, unnest(v.external) AS u(url) WHERE u.url IS NOT NULL AND u.url <> ''
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY title, url ORDER BY back) AS nth FROM carried
), origins AS (
  SELECT * FROM runs WHERE back = nth QUALIFY row_number() OVER (PARTITION BY title, url ORDER BY back DESC) = 1
)
SELECT title, url, rev_id, ts, username, user_id, count(*) OVER (PARTITION BY url) AS pages FROM origins
