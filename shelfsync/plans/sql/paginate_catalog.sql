SELECT store_id, platform_id, place // size + 1 AS page_no, (place % size)::INT AS pos,
    place // size * size AS page_offset, total, page_no * size < total AS has_next_page
FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY platform_id) - 1 AS place,
        count(*) OVER (PARTITION BY store_id) AS total, if(store_id = 'shopee', 50, 100) AS size
    FROM products
)
