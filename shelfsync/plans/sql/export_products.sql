FROM products
