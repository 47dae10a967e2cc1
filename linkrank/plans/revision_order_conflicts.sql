-- Titles whose highest rev_id is not their latest revision in time.
WITH r AS (SELECT title, rev_id, ts FROM revisions WHERE ts IS NOT NULL),
a AS (SELECT title, rev_id AS max_rev_id, ts AS max_ts FROM r QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1),
b AS (SELECT title, rev_id AS latest_rev_id, ts AS latest_ts FROM r QUALIFY row_number() OVER (PARTITION BY title ORDER BY ts DESC, rev_id DESC) = 1)
SELECT a.title, max_rev_id, max_ts, latest_rev_id, latest_ts FROM a JOIN b USING (title) WHERE max_rev_id <> latest_rev_id
