-- uses: utc_readings
SELECT * FROM utc_readings WHERE year(reading_ts) = 2025
