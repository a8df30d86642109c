SELECT date_id, date, year, month, quarter, month_name, day_name FROM dim_date ORDER BY date_id LIMIT 10
