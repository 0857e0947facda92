SELECT seq, id, ts, vc FROM sensor_readings
