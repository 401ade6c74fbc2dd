-- uses: sync_all
FROM sync_all
