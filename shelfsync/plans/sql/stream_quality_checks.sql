-- uses: stream_merge_staged, stream_merge_staged as checked, catalog_verdicts
FROM catalog_verdicts
