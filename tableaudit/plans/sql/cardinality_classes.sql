-- Cardinality class of each string column of bookings.
WITH s AS (SELECT count(*) AS n, count(DISTINCT booking_ref) AS d0, count(DISTINCT property_code) AS d1, count(DISTINCT room_type) AS d2, count(DISTINCT channel) AS d3, count(DISTINCT checkin_date) AS d4, count(DISTINCT is_member) AS d5, count(DISTINCT currency) AS d6, count(DISTINCT guest_email) AS d7, count(DISTINCT special_requests) AS d8, count(DISTINCT rating) AS d9 FROM bookings)
SELECT 'booking_ref' AS column_name, d0 AS unique_values, CASE WHEN d0 > 0.5 * n THEN 'high' WHEN d0 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
UNION ALL
SELECT 'property_code' AS column_name, d1 AS unique_values, CASE WHEN d1 > 0.5 * n THEN 'high' WHEN d1 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
UNION ALL
SELECT 'room_type' AS column_name, d2 AS unique_values, CASE WHEN d2 > 0.5 * n THEN 'high' WHEN d2 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
UNION ALL
SELECT 'channel' AS column_name, d3 AS unique_values, CASE WHEN d3 > 0.5 * n THEN 'high' WHEN d3 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
UNION ALL
SELECT 'checkin_date' AS column_name, d4 AS unique_values, CASE WHEN d4 > 0.5 * n THEN 'high' WHEN d4 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
UNION ALL
SELECT 'is_member' AS column_name, d5 AS unique_values, CASE WHEN d5 > 0.5 * n THEN 'high' WHEN d5 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
UNION ALL
SELECT 'currency' AS column_name, d6 AS unique_values, CASE WHEN d6 > 0.5 * n THEN 'high' WHEN d6 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
UNION ALL
SELECT 'guest_email' AS column_name, d7 AS unique_values, CASE WHEN d7 > 0.5 * n THEN 'high' WHEN d7 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
UNION ALL
SELECT 'special_requests' AS column_name, d8 AS unique_values, CASE WHEN d8 > 0.5 * n THEN 'high' WHEN d8 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
UNION ALL
SELECT 'rating' AS column_name, d9 AS unique_values, CASE WHEN d9 > 0.5 * n THEN 'high' WHEN d9 > 20 THEN 'medium' ELSE 'low' END AS cardinality FROM s
