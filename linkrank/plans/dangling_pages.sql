-- Current pages whose chosen revision has no usable link.
WITH snap AS (SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) = 1)
SELECT title, rev_id, main IS NULL AS main_is_null FROM snap WHERE len(list_filter(coalesce(main, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '')) = 0
