SELECT * FROM settled_readings
