-- Values more than three population standard deviations from the mean, per meter column.
WITH l AS (SELECT row_pos, 'voltage' AS column_name, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'current_a' AS column_name, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'power_factor' AS column_name, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'kw' AS column_name, CASE WHEN isnan(kw) THEN NULL ELSE kw END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'kwh' AS column_name, CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'temp_c' AS column_name, CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS value FROM meter_readings),
s AS (SELECT column_name, avg(value) AS mean, stddev_pop(value) AS std, count(value) AS m FROM l GROUP BY column_name)
SELECT s.column_name, mean, std, CASE WHEN std = 0 OR m < 4 THEN 0 ELSE count(*) FILTER (WHERE abs((l.value - mean) / std) > 3) END AS outlier_count FROM s JOIN l USING (column_name) GROUP BY s.column_name, mean, std, m
