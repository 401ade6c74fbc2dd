-- uses: run_audit
SELECT run_id, shop_id, pages, rejected_pages FROM run_audit WHERE ids_found = 0
