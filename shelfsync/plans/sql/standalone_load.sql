-- uses: sync_all
SELECT * EXCLUDE (item_id, rpc) FROM sync_all
