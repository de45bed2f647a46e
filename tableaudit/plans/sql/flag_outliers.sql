-- A flag per meter measurement column marking values outside the fences.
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
f AS (SELECT column_name, m, CASE WHEN m >= 4 THEN q1 END AS q1, CASE WHEN m >= 4 THEN q3 END AS q3, CASE WHEN m >= 4 THEN q1 - 1.5 * (q3 - q1) END AS lower, CASE WHEN m >= 4 THEN q3 + 1.5 * (q3 - q1) END AS upper FROM f0)
SELECT row_pos, coalesce(CASE WHEN isnan(voltage) THEN NULL ELSE voltage END < (SELECT lower FROM f WHERE column_name = 'voltage') OR CASE WHEN isnan(voltage) THEN NULL ELSE voltage END > (SELECT upper FROM f WHERE column_name = 'voltage'), false) AS voltage_is_outlier, coalesce(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END < (SELECT lower FROM f WHERE column_name = 'current_a') OR CASE WHEN isnan(current_a) THEN NULL ELSE current_a END > (SELECT upper FROM f WHERE column_name = 'current_a'), false) AS current_a_is_outlier, coalesce(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END < (SELECT lower FROM f WHERE column_name = 'power_factor') OR CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END > (SELECT upper FROM f WHERE column_name = 'power_factor'), false) AS power_factor_is_outlier, coalesce(CASE WHEN isnan(kw) THEN NULL ELSE kw END < (SELECT lower FROM f WHERE column_name = 'kw') OR CASE WHEN isnan(kw) THEN NULL ELSE kw END > (SELECT upper FROM f WHERE column_name = 'kw'), false) AS kw_is_outlier, coalesce(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END < (SELECT lower FROM f WHERE column_name = 'kwh') OR CASE WHEN isnan(kwh) THEN NULL ELSE kwh END > (SELECT upper FROM f WHERE column_name = 'kwh'), false) AS kwh_is_outlier, coalesce(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END < (SELECT lower FROM f WHERE column_name = 'temp_c') OR CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END > (SELECT upper FROM f WHERE column_name = 'temp_c'), false) AS temp_c_is_outlier FROM meter_readings
