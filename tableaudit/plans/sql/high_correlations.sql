-- Strongly correlated pairs of meter measurement columns.
WITH m AS (SELECT 'voltage' AS column_a, 'current_a' AS column_b, regr_sxy(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) / sqrt(regr_sxx(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) * regr_syy(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END)) AS r FROM meter_readings
UNION ALL
SELECT 'voltage' AS column_a, 'power_factor' AS column_b, regr_sxy(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) / sqrt(regr_sxx(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) * regr_syy(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END)) AS r FROM meter_readings
UNION ALL
SELECT 'voltage' AS column_a, 'kw' AS column_b, regr_sxy(CASE WHEN isnan(kw) THEN NULL ELSE kw END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) / sqrt(regr_sxx(CASE WHEN isnan(kw) THEN NULL ELSE kw END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) * regr_syy(CASE WHEN isnan(kw) THEN NULL ELSE kw END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END)) AS r FROM meter_readings
UNION ALL
SELECT 'voltage' AS column_a, 'kwh' AS column_b, regr_sxy(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) / sqrt(regr_sxx(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) * regr_syy(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END)) AS r FROM meter_readings
UNION ALL
SELECT 'voltage' AS column_a, 'temp_c' AS column_b, regr_sxy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) / sqrt(regr_sxx(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) * regr_syy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END)) AS r FROM meter_readings
UNION ALL
SELECT 'current_a' AS column_a, 'power_factor' AS column_b, regr_sxy(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) / sqrt(regr_sxx(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) * regr_syy(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END)) AS r FROM meter_readings
UNION ALL
SELECT 'current_a' AS column_a, 'kw' AS column_b, regr_sxy(CASE WHEN isnan(kw) THEN NULL ELSE kw END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) / sqrt(regr_sxx(CASE WHEN isnan(kw) THEN NULL ELSE kw END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) * regr_syy(CASE WHEN isnan(kw) THEN NULL ELSE kw END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END)) AS r FROM meter_readings
UNION ALL
SELECT 'current_a' AS column_a, 'kwh' AS column_b, regr_sxy(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) / sqrt(regr_sxx(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) * regr_syy(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END)) AS r FROM meter_readings
UNION ALL
SELECT 'current_a' AS column_a, 'temp_c' AS column_b, regr_sxy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) / sqrt(regr_sxx(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) * regr_syy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(current_a) THEN NULL ELSE current_a END)) AS r FROM meter_readings
UNION ALL
SELECT 'power_factor' AS column_a, 'kw' AS column_b, regr_sxy(CASE WHEN isnan(kw) THEN NULL ELSE kw END, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END) / sqrt(regr_sxx(CASE WHEN isnan(kw) THEN NULL ELSE kw END, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END) * regr_syy(CASE WHEN isnan(kw) THEN NULL ELSE kw END, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END)) AS r FROM meter_readings
UNION ALL
SELECT 'power_factor' AS column_a, 'kwh' AS column_b, regr_sxy(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END) / sqrt(regr_sxx(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END) * regr_syy(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END)) AS r FROM meter_readings
UNION ALL
SELECT 'power_factor' AS column_a, 'temp_c' AS column_b, regr_sxy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END) / sqrt(regr_sxx(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END) * regr_syy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END)) AS r FROM meter_readings
UNION ALL
SELECT 'kw' AS column_a, 'kwh' AS column_b, regr_sxy(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(kw) THEN NULL ELSE kw END) / sqrt(regr_sxx(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(kw) THEN NULL ELSE kw END) * regr_syy(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, CASE WHEN isnan(kw) THEN NULL ELSE kw END)) AS r FROM meter_readings
UNION ALL
SELECT 'kw' AS column_a, 'temp_c' AS column_b, regr_sxy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(kw) THEN NULL ELSE kw END) / sqrt(regr_sxx(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(kw) THEN NULL ELSE kw END) * regr_syy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(kw) THEN NULL ELSE kw END)) AS r FROM meter_readings
UNION ALL
SELECT 'kwh' AS column_a, 'temp_c' AS column_b, regr_sxy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(kwh) THEN NULL ELSE kwh END) / sqrt(regr_sxx(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(kwh) THEN NULL ELSE kwh END) * regr_syy(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, CASE WHEN isnan(kwh) THEN NULL ELSE kwh END)) AS r FROM meter_readings)
SELECT column_a, column_b, round(r, 3) AS correlation, CASE WHEN r > 0 THEN 'strong positive' ELSE 'strong negative' END AS strength FROM m WHERE abs(r) > 0.7
