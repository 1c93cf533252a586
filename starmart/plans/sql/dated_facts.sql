SELECT f.*, t.date_value
FROM nutrition_snapshots f JOIN mart_time t ON t.time_id = f.time_sk
