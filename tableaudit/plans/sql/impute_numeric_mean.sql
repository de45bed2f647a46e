-- Meter measurements with missing values filled by the column mean.
SELECT row_pos, coalesce(CASE WHEN isnan(voltage) THEN NULL ELSE voltage END, (SELECT avg(CASE WHEN isnan(voltage) THEN NULL ELSE voltage END) FROM meter_readings)) AS voltage, coalesce(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END, (SELECT avg(CASE WHEN isnan(current_a) THEN NULL ELSE current_a END) FROM meter_readings)) AS current_a, coalesce(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END, (SELECT avg(CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END) FROM meter_readings)) AS power_factor, coalesce(CASE WHEN isnan(kw) THEN NULL ELSE kw END, (SELECT avg(CASE WHEN isnan(kw) THEN NULL ELSE kw END) FROM meter_readings)) AS kw, coalesce(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END, (SELECT avg(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END) FROM meter_readings)) AS kwh, coalesce(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, (SELECT avg(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END) FROM meter_readings)) AS temp_c FROM meter_readings
