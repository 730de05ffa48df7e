SELECT business_id, name, categories FROM food
