SELECT 'user_info' AS table_name, count(*) AS row_count FROM user_info
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'city_info', count(*) FROM city_info
