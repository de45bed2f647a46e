-- Meter measurements clamped to their interquartile fences.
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
SELECT row_pos, CASE WHEN (SELECT lower FROM f WHERE column_name = 'voltage') IS NULL THEN voltage WHEN CASE WHEN isnan(voltage) THEN NULL ELSE voltage END < (SELECT lower FROM f WHERE column_name = 'voltage') THEN (SELECT lower FROM f WHERE column_name = 'voltage') WHEN CASE WHEN isnan(voltage) THEN NULL ELSE voltage END > (SELECT upper FROM f WHERE column_name = 'voltage') THEN (SELECT upper FROM f WHERE column_name = 'voltage') ELSE CASE WHEN isnan(voltage) THEN NULL ELSE voltage END END AS voltage, CASE WHEN (SELECT lower FROM f WHERE column_name = 'current_a') IS NULL THEN current_a WHEN CASE WHEN isnan(current_a) THEN NULL ELSE current_a END < (SELECT lower FROM f WHERE column_name = 'current_a') THEN (SELECT lower FROM f WHERE column_name = 'current_a') WHEN CASE WHEN isnan(current_a) THEN NULL ELSE current_a END > (SELECT upper FROM f WHERE column_name = 'current_a') THEN (SELECT upper FROM f WHERE column_name = 'current_a') ELSE CASE WHEN isnan(current_a) THEN NULL ELSE current_a END END AS current_a, CASE WHEN (SELECT lower FROM f WHERE column_name = 'power_factor') IS NULL THEN power_factor WHEN CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END < (SELECT lower FROM f WHERE column_name = 'power_factor') THEN (SELECT lower FROM f WHERE column_name = 'power_factor') WHEN CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END > (SELECT upper FROM f WHERE column_name = 'power_factor') THEN (SELECT upper FROM f WHERE column_name = 'power_factor') ELSE CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END END AS power_factor, CASE WHEN (SELECT lower FROM f WHERE column_name = 'kw') IS NULL THEN kw WHEN CASE WHEN isnan(kw) THEN NULL ELSE kw END < (SELECT lower FROM f WHERE column_name = 'kw') THEN (SELECT lower FROM f WHERE column_name = 'kw') WHEN CASE WHEN isnan(kw) THEN NULL ELSE kw END > (SELECT upper FROM f WHERE column_name = 'kw') THEN (SELECT upper FROM f WHERE column_name = 'kw') ELSE CASE WHEN isnan(kw) THEN NULL ELSE kw END END AS kw, CASE WHEN (SELECT lower FROM f WHERE column_name = 'kwh') IS NULL THEN kwh WHEN CASE WHEN isnan(kwh) THEN NULL ELSE kwh END < (SELECT lower FROM f WHERE column_name = 'kwh') THEN (SELECT lower FROM f WHERE column_name = 'kwh') WHEN CASE WHEN isnan(kwh) THEN NULL ELSE kwh END > (SELECT upper FROM f WHERE column_name = 'kwh') THEN (SELECT upper FROM f WHERE column_name = 'kwh') ELSE CASE WHEN isnan(kwh) THEN NULL ELSE kwh END END AS kwh, CASE WHEN (SELECT lower FROM f WHERE column_name = 'temp_c') IS NULL THEN temp_c WHEN CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END < (SELECT lower FROM f WHERE column_name = 'temp_c') THEN (SELECT lower FROM f WHERE column_name = 'temp_c') WHEN CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END > (SELECT upper FROM f WHERE column_name = 'temp_c') THEN (SELECT upper FROM f WHERE column_name = 'temp_c') ELSE CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END END AS temp_c FROM meter_readings
