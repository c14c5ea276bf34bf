SELECT * EXCLUDE (route) FROM seller_figures WHERE route = 'csv'
