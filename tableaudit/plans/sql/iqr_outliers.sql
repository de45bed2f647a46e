-- Interquartile fences and outlier counts of the meter measurement columns.
WITH f0 AS (SELECT 'voltage' AS column_name, count(CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) AS m, quantile_cont(CASE WHEN isnan(voltage) THEN NULL ELSE voltage END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(voltage) THEN NULL ELSE voltage END, 0.75) AS q3 FROM meter_readings
UNION ALL
SELECT 'current_a' AS column_name, count(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) AS m, quantile_cont(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END, 0.75) AS q3 FROM meter_readings
UNION ALL
SELECT 'power_factor' AS column_name, count(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END) AS m, quantile_cont(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END, 0.75) AS q3 FROM meter_readings
UNION ALL
SELECT 'kw' AS column_name, count(CASE WHEN isnan(kw) THEN NULL ELSE kw END) AS m, quantile_cont(CASE WHEN isnan(kw) THEN NULL ELSE kw END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(kw) THEN NULL ELSE kw END, 0.75) AS q3 FROM meter_readings
UNION ALL
SELECT 'kwh' AS column_name, count(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END) AS m, quantile_cont(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, 0.75) AS q3 FROM meter_readings
UNION ALL
SELECT 'temp_c' AS column_name, count(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END) AS m, quantile_cont(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, 0.75) AS q3 FROM meter_readings),
f AS (SELECT column_name, m, CASE WHEN m >= 4 THEN q1 END AS q1, CASE WHEN m >= 4 THEN q3 END AS q3, CASE WHEN m >= 4 THEN q1 - 1.5 * (q3 - q1) END AS lower, CASE WHEN m >= 4 THEN q3 + 1.5 * (q3 - q1) END AS upper FROM f0),
l AS (SELECT row_pos, 'voltage' AS column_name, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'current_a' AS column_name, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'power_factor' AS column_name, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'kw' AS column_name, CASE WHEN isnan(kw) THEN NULL ELSE kw END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'kwh' AS column_name, CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS value FROM meter_readings
UNION ALL
SELECT row_pos, 'temp_c' AS column_name, CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS value FROM meter_readings)
SELECT f.column_name, q1, q3, lower, upper, count(l.value) FILTER (WHERE l.value < lower OR l.value > upper) AS outlier_count FROM f JOIN l USING (column_name) GROUP BY ALL
