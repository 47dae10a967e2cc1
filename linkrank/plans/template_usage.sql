-- Templates of the current pages: pages using each and total uses.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1), t AS (SELECT s.title, u.t FROM snap s, unnest(s.template) AS u(t) WHERE u.t IS NOT NULL AND u.t <> '')
SELECT t AS template, count(DISTINCT title) AS pages, count(*) AS uses FROM t GROUP BY t
