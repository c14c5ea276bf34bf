SELECT COLUMNS('product_(\w+)') AS "\1" FROM current_products_category
