-- uses: sync_all, sync_all as checked, catalog_verdicts
FROM catalog_verdicts
