-- uses: parsed_pages
WITH RECURSIVE stations AS (
    SELECT run_id, page_no, page_offset, verdict,
        CASE WHEN verdict = 'ok' AND has_next_page THEN coalesce(next_offset, page_offset + page_size) END AS leads_to
    FROM parsed_pages
    WHERE feed = 'shopee_list'
    QUALIFY row_number() OVER (PARTITION BY run_id, page_offset ORDER BY page_no) = 1
), walked AS (
    SELECT *, [page_offset] AS seen FROM stations WHERE page_offset = 0
    UNION ALL
    SELECT s.*, list_append(w.seen, s.page_offset)
    FROM walked w JOIN stations s ON s.run_id = w.run_id AND s.page_offset = w.leads_to
    WHERE NOT list_contains(w.seen, s.page_offset)
)
SELECT w.run_id, len(w.seen) AS step, w.page_no, w.page_offset, w.leads_to AS next_offset,
    CASE
        WHEN w.verdict <> 'ok' THEN 'failed'
        WHEN w.leads_to IS NULL THEN 'finished'
        WHEN s.run_id IS NULL THEN 'missing_page'
        WHEN list_contains(w.seen, w.leads_to) THEN 'loop'
        ELSE 'continued'
    END AS outcome
FROM walked w LEFT JOIN stations s ON s.run_id = w.run_id AND s.page_offset = w.leads_to
