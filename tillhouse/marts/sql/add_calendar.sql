SELECT date, day_of_week, day_name, month, year FROM ${daily_trends}
