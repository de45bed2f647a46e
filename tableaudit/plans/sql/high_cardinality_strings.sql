-- String columns of bookings with almost one distinct value per row.
WITH s AS (SELECT count(*) AS n, count(DISTINCT booking_ref) AS d0, count(DISTINCT property_code) AS d1, count(DISTINCT room_type) AS d2, count(DISTINCT channel) AS d3, count(DISTINCT checkin_date) AS d4, count(DISTINCT is_member) AS d5, count(DISTINCT currency) AS d6, count(DISTINCT guest_email) AS d7, count(DISTINCT special_requests) AS d8, count(DISTINCT rating) AS d9 FROM bookings)
SELECT 'booking_ref' AS column_name, d0 AS unique_count, round(d0 / n, 2) AS cardinality_ratio FROM s WHERE d0 > 0.8 * n AND d0 > 100
UNION ALL
SELECT 'property_code' AS column_name, d1 AS unique_count, round(d1 / n, 2) AS cardinality_ratio FROM s WHERE d1 > 0.8 * n AND d1 > 100
UNION ALL
SELECT 'room_type' AS column_name, d2 AS unique_count, round(d2 / n, 2) AS cardinality_ratio FROM s WHERE d2 > 0.8 * n AND d2 > 100
UNION ALL
SELECT 'channel' AS column_name, d3 AS unique_count, round(d3 / n, 2) AS cardinality_ratio FROM s WHERE d3 > 0.8 * n AND d3 > 100
UNION ALL
SELECT 'checkin_date' AS column_name, d4 AS unique_count, round(d4 / n, 2) AS cardinality_ratio FROM s WHERE d4 > 0.8 * n AND d4 > 100
UNION ALL
SELECT 'is_member' AS column_name, d5 AS unique_count, round(d5 / n, 2) AS cardinality_ratio FROM s WHERE d5 > 0.8 * n AND d5 > 100
UNION ALL
SELECT 'currency' AS column_name, d6 AS unique_count, round(d6 / n, 2) AS cardinality_ratio FROM s WHERE d6 > 0.8 * n AND d6 > 100
UNION ALL
SELECT 'guest_email' AS column_name, d7 AS unique_count, round(d7 / n, 2) AS cardinality_ratio FROM s WHERE d7 > 0.8 * n AND d7 > 100
UNION ALL
SELECT 'special_requests' AS column_name, d8 AS unique_count, round(d8 / n, 2) AS cardinality_ratio FROM s WHERE d8 > 0.8 * n AND d8 > 100
UNION ALL
SELECT 'rating' AS column_name, d9 AS unique_count, round(d9 / n, 2) AS cardinality_ratio FROM s WHERE d9 > 0.8 * n AND d9 > 100
