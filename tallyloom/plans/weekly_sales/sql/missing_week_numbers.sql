SELECT range::INT AS week_number FROM range(1, 54) WHERE range NOT IN (SELECT week_number FROM clean)
