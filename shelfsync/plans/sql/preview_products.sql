SELECT *, coalesce(left(nullif(image_url, ''), 50), 'None') || '...' AS image_preview
FROM products
ORDER BY store_id, platform_id
LIMIT 10
