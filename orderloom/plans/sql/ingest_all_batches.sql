SELECT * EXCLUDE (route) FROM load_outcomes WHERE route = 'typed'
