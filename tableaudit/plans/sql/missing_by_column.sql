-- Columns of bookings with missing values: count, share, severity and advice.
WITH s AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE booking_ref IS NULL) AS m0,
  count(*) FILTER (WHERE guest_id IS NULL) AS m1,
  count(*) FILTER (WHERE property_code IS NULL) AS m2,
  count(*) FILTER (WHERE room_type IS NULL) AS m3,
  count(*) FILTER (WHERE channel IS NULL) AS m4,
  count(*) FILTER (WHERE booked_at IS NULL) AS m5,
  count(*) FILTER (WHERE checkin_date IS NULL) AS m6,
  count(*) FILTER (WHERE (nights IS NULL OR isnan(nights))) AS m7,
  count(*) FILTER (WHERE guests IS NULL) AS m8,
  count(*) FILTER (WHERE (nightly_rate IS NULL OR isnan(nightly_rate))) AS m9,
  count(*) FILTER (WHERE (discount_pct IS NULL OR isnan(discount_pct))) AS m10,
  count(*) FILTER (WHERE (total_amount IS NULL OR isnan(total_amount))) AS m11,
  count(*) FILTER (WHERE is_member IS NULL) AS m12,
  count(*) FILTER (WHERE currency IS NULL) AS m13,
  count(*) FILTER (WHERE guest_email IS NULL) AS m14,
  count(*) FILTER (WHERE special_requests IS NULL) AS m15,
  count(*) FILTER (WHERE rating IS NULL) AS m16,
  count(*) FILTER (WHERE tags IS NULL) AS m17 FROM bookings)
SELECT 'booking_ref' AS column_name, m0 AS missing_count, round((100.0 * m0 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m0 / n) < 5 THEN 'Low' WHEN (100.0 * m0 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m0 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m0 > 0
UNION ALL
SELECT 'guest_id' AS column_name, m1 AS missing_count, round((100.0 * m1 / n), 2) AS missing_percentage, 'bigint' AS data_type, CASE WHEN (100.0 * m1 / n) < 5 THEN 'Low' WHEN (100.0 * m1 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m1 / n) > 50 THEN 'drop' ELSE 'impute_numeric' END AS advice FROM s WHERE m1 > 0
UNION ALL
SELECT 'property_code' AS column_name, m2 AS missing_count, round((100.0 * m2 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m2 / n) < 5 THEN 'Low' WHEN (100.0 * m2 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m2 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m2 > 0
UNION ALL
SELECT 'room_type' AS column_name, m3 AS missing_count, round((100.0 * m3 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m3 / n) < 5 THEN 'Low' WHEN (100.0 * m3 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m3 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m3 > 0
UNION ALL
SELECT 'channel' AS column_name, m4 AS missing_count, round((100.0 * m4 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m4 / n) < 5 THEN 'Low' WHEN (100.0 * m4 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m4 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m4 > 0
UNION ALL
SELECT 'booked_at' AS column_name, m5 AS missing_count, round((100.0 * m5 / n), 2) AS missing_percentage, 'timestamp_ntz' AS data_type, CASE WHEN (100.0 * m5 / n) < 5 THEN 'Low' WHEN (100.0 * m5 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m5 / n) > 50 THEN 'drop' ELSE 'impute_temporal' END AS advice FROM s WHERE m5 > 0
UNION ALL
SELECT 'checkin_date' AS column_name, m6 AS missing_count, round((100.0 * m6 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m6 / n) < 5 THEN 'Low' WHEN (100.0 * m6 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m6 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m6 > 0
UNION ALL
SELECT 'nights' AS column_name, m7 AS missing_count, round((100.0 * m7 / n), 2) AS missing_percentage, 'double' AS data_type, CASE WHEN (100.0 * m7 / n) < 5 THEN 'Low' WHEN (100.0 * m7 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m7 / n) > 50 THEN 'drop' ELSE 'impute_numeric' END AS advice FROM s WHERE m7 > 0
UNION ALL
SELECT 'guests' AS column_name, m8 AS missing_count, round((100.0 * m8 / n), 2) AS missing_percentage, 'int' AS data_type, CASE WHEN (100.0 * m8 / n) < 5 THEN 'Low' WHEN (100.0 * m8 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m8 / n) > 50 THEN 'drop' ELSE 'impute_numeric' END AS advice FROM s WHERE m8 > 0
UNION ALL
SELECT 'nightly_rate' AS column_name, m9 AS missing_count, round((100.0 * m9 / n), 2) AS missing_percentage, 'double' AS data_type, CASE WHEN (100.0 * m9 / n) < 5 THEN 'Low' WHEN (100.0 * m9 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m9 / n) > 50 THEN 'drop' ELSE 'impute_numeric' END AS advice FROM s WHERE m9 > 0
UNION ALL
SELECT 'discount_pct' AS column_name, m10 AS missing_count, round((100.0 * m10 / n), 2) AS missing_percentage, 'double' AS data_type, CASE WHEN (100.0 * m10 / n) < 5 THEN 'Low' WHEN (100.0 * m10 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m10 / n) > 50 THEN 'drop' ELSE 'impute_numeric' END AS advice FROM s WHERE m10 > 0
UNION ALL
SELECT 'total_amount' AS column_name, m11 AS missing_count, round((100.0 * m11 / n), 2) AS missing_percentage, 'double' AS data_type, CASE WHEN (100.0 * m11 / n) < 5 THEN 'Low' WHEN (100.0 * m11 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m11 / n) > 50 THEN 'drop' ELSE 'impute_numeric' END AS advice FROM s WHERE m11 > 0
UNION ALL
SELECT 'is_member' AS column_name, m12 AS missing_count, round((100.0 * m12 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m12 / n) < 5 THEN 'Low' WHEN (100.0 * m12 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m12 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m12 > 0
UNION ALL
SELECT 'currency' AS column_name, m13 AS missing_count, round((100.0 * m13 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m13 / n) < 5 THEN 'Low' WHEN (100.0 * m13 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m13 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m13 > 0
UNION ALL
SELECT 'guest_email' AS column_name, m14 AS missing_count, round((100.0 * m14 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m14 / n) < 5 THEN 'Low' WHEN (100.0 * m14 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m14 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m14 > 0
UNION ALL
SELECT 'special_requests' AS column_name, m15 AS missing_count, round((100.0 * m15 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m15 / n) < 5 THEN 'Low' WHEN (100.0 * m15 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m15 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m15 > 0
UNION ALL
SELECT 'rating' AS column_name, m16 AS missing_count, round((100.0 * m16 / n), 2) AS missing_percentage, 'string' AS data_type, CASE WHEN (100.0 * m16 / n) < 5 THEN 'Low' WHEN (100.0 * m16 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m16 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m16 > 0
UNION ALL
SELECT 'tags' AS column_name, m17 AS missing_count, round((100.0 * m17 / n), 2) AS missing_percentage, 'array<string>' AS data_type, CASE WHEN (100.0 * m17 / n) < 5 THEN 'Low' WHEN (100.0 * m17 / n) < 20 THEN 'Medium' ELSE 'High' END AS severity, CASE WHEN (100.0 * m17 / n) > 50 THEN 'drop' ELSE 'impute_categorical' END AS advice FROM s WHERE m17 > 0
