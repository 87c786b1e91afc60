SELECT * FROM check_results WHERE model = 'fct_order_items'
