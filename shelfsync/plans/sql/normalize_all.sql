-- The product records of all three marketplaces.
-- uses: normalize_shopee, normalize_redmart, normalize_lazada
FROM normalize_shopee UNION ALL BY NAME FROM normalize_redmart UNION ALL BY NAME FROM normalize_lazada
