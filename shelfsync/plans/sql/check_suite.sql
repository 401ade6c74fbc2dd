-- uses: products as checked, catalog_verdicts
FROM catalog_verdicts
