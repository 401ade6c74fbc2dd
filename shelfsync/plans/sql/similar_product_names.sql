WITH names AS (
    SELECT name, list_distinct(string_split(name, ' ')) AS words
    FROM (
        SELECT DISTINCT trim(regexp_replace(lower(product_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name FROM products
    )
    WHERE name <> ''
), uses AS (
    SELECT name, len(words) AS size, unnest(words) AS word FROM names
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses a JOIN uses b ON a.word = b.word AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 9 * count(*) >= 4 * (a.size + b.size)
