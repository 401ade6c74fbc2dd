-- uses: normalize_all
WITH run_days AS (
    SELECT run_id, min(fetched_at)::DATE AS load_date FROM api_pages GROUP BY run_id
), dated AS (
    SELECT load_date, platform_id, store_id FROM normalize_all JOIN run_days USING (run_id)
), new_keys AS (
    SELECT min(load_date) AS load_date
    FROM dated ANTI JOIN products USING (platform_id, store_id)
    GROUP BY platform_id, store_id
)
SELECT load_date, runs,
    (SELECT count(*) FROM dated d WHERE d.load_date = l.load_date) AS records,
    (SELECT count(DISTINCT (platform_id, store_id)) FROM dated d WHERE d.load_date = l.load_date) AS keys_written,
    (SELECT count(*) FROM products) + (SELECT count(*) FROM new_keys n WHERE n.load_date <= l.load_date) AS table_rows
FROM (SELECT load_date, count(*) AS runs FROM run_days GROUP BY load_date) l
