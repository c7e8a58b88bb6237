SELECT user_id, username, name, age, professional, gender FROM user_info WHERE age >= 20 AND age <= 50
