SELECT min(id) AS id, * EXCLUDE (id) FROM sensor_readings GROUP BY ALL
