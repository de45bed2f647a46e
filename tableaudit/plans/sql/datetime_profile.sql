-- Earliest and latest reading time and whole days between.
SELECT 'read_at' AS column_name, min(read_at) AS min_date, max(read_at) AS max_date, coalesce(CAST(floor(epoch_us(max(read_at)) / 86400000000.0 - epoch_us(min(read_at)) / 86400000000.0) AS BIGINT), 0) AS date_range_days FROM meter_readings
