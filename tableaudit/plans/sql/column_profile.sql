-- Per column of bookings: type, class, exact distinct count and nulls (NaN as null).
WITH s AS (SELECT count(*) AS n,
  count(DISTINCT booking_ref) AS d0,
  count(*) FILTER (WHERE booking_ref IS NULL) AS m0,
  count(DISTINCT guest_id) AS d1,
  count(*) FILTER (WHERE guest_id IS NULL) AS m1,
  count(DISTINCT property_code) AS d2,
  count(*) FILTER (WHERE property_code IS NULL) AS m2,
  count(DISTINCT room_type) AS d3,
  count(*) FILTER (WHERE room_type IS NULL) AS m3,
  count(DISTINCT channel) AS d4,
  count(*) FILTER (WHERE channel IS NULL) AS m4,
  count(DISTINCT booked_at) AS d5,
  count(*) FILTER (WHERE booked_at IS NULL) AS m5,
  count(DISTINCT checkin_date) AS d6,
  count(*) FILTER (WHERE checkin_date IS NULL) AS m6,
  count(DISTINCT CASE WHEN isnan(nights) THEN NULL ELSE nights END) AS d7,
  count(*) FILTER (WHERE (nights IS NULL OR isnan(nights))) AS m7,
  count(DISTINCT guests) AS d8,
  count(*) FILTER (WHERE guests IS NULL) AS m8,
  count(DISTINCT CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END) AS d9,
  count(*) FILTER (WHERE (nightly_rate IS NULL OR isnan(nightly_rate))) AS m9,
  count(DISTINCT CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END) AS d10,
  count(*) FILTER (WHERE (discount_pct IS NULL OR isnan(discount_pct))) AS m10,
  count(DISTINCT CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS d11,
  count(*) FILTER (WHERE (total_amount IS NULL OR isnan(total_amount))) AS m11,
  count(DISTINCT is_member) AS d12,
  count(*) FILTER (WHERE is_member IS NULL) AS m12,
  count(DISTINCT currency) AS d13,
  count(*) FILTER (WHERE currency IS NULL) AS m13,
  count(DISTINCT guest_email) AS d14,
  count(*) FILTER (WHERE guest_email IS NULL) AS m14,
  count(DISTINCT special_requests) AS d15,
  count(*) FILTER (WHERE special_requests IS NULL) AS m15,
  count(DISTINCT rating) AS d16,
  count(*) FILTER (WHERE rating IS NULL) AS m16,
  count(DISTINCT tags) AS d17,
  count(*) FILTER (WHERE tags IS NULL) AS m17 FROM bookings)
SELECT 'booking_ref' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d0 AS unique_values, m0 AS null_count, round(100.0 * m0 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'guest_id' AS column_name, 'bigint' AS data_type, 'numeric' AS column_class, d1 AS unique_values, m1 AS null_count, round(100.0 * m1 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'property_code' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d2 AS unique_values, m2 AS null_count, round(100.0 * m2 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'room_type' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d3 AS unique_values, m3 AS null_count, round(100.0 * m3 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'channel' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d4 AS unique_values, m4 AS null_count, round(100.0 * m4 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'booked_at' AS column_name, 'timestamp_ntz' AS data_type, 'datetime' AS column_class, d5 AS unique_values, m5 AS null_count, round(100.0 * m5 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'checkin_date' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d6 AS unique_values, m6 AS null_count, round(100.0 * m6 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'nights' AS column_name, 'double' AS data_type, 'numeric' AS column_class, d7 AS unique_values, m7 AS null_count, round(100.0 * m7 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'guests' AS column_name, 'int' AS data_type, 'numeric' AS column_class, d8 AS unique_values, m8 AS null_count, round(100.0 * m8 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'nightly_rate' AS column_name, 'double' AS data_type, 'numeric' AS column_class, d9 AS unique_values, m9 AS null_count, round(100.0 * m9 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'discount_pct' AS column_name, 'double' AS data_type, 'numeric' AS column_class, d10 AS unique_values, m10 AS null_count, round(100.0 * m10 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'total_amount' AS column_name, 'double' AS data_type, 'numeric' AS column_class, d11 AS unique_values, m11 AS null_count, round(100.0 * m11 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'is_member' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d12 AS unique_values, m12 AS null_count, round(100.0 * m12 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'currency' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d13 AS unique_values, m13 AS null_count, round(100.0 * m13 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'guest_email' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d14 AS unique_values, m14 AS null_count, round(100.0 * m14 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'special_requests' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d15 AS unique_values, m15 AS null_count, round(100.0 * m15 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'rating' AS column_name, 'string' AS data_type, 'categorical' AS column_class, d16 AS unique_values, m16 AS null_count, round(100.0 * m16 / n, 2) AS null_percentage FROM s
UNION ALL
SELECT 'tags' AS column_name, 'array<string>' AS data_type, 'other' AS column_class, d17 AS unique_values, m17 AS null_count, round(100.0 * m17 / n, 2) AS null_percentage FROM s
