-- One-row summary of bookings: shape, classes, duplicates, size and warnings.
WITH s AS (SELECT count(*) AS n, count(DISTINCT booking_ref) AS d0, count(*) FILTER (WHERE booking_ref IS NULL) AS m0, count(DISTINCT guest_id) AS d1, count(*) FILTER (WHERE guest_id IS NULL) AS m1, count(DISTINCT property_code) AS d2, count(*) FILTER (WHERE property_code IS NULL) AS m2, count(DISTINCT room_type) AS d3, count(*) FILTER (WHERE room_type IS NULL) AS m3, count(DISTINCT channel) AS d4, count(*) FILTER (WHERE channel IS NULL) AS m4, count(DISTINCT booked_at) AS d5, count(*) FILTER (WHERE booked_at IS NULL) AS m5, count(DISTINCT checkin_date) AS d6, count(*) FILTER (WHERE checkin_date IS NULL) AS m6, count(DISTINCT CASE WHEN isnan(nights) THEN NULL ELSE nights END) AS d7, count(*) FILTER (WHERE (nights IS NULL OR isnan(nights))) AS m7, count(DISTINCT guests) AS d8, count(*) FILTER (WHERE guests IS NULL) AS m8, count(DISTINCT CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END) AS d9, count(*) FILTER (WHERE (nightly_rate IS NULL OR isnan(nightly_rate))) AS m9, count(DISTINCT CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END) AS d10, count(*) FILTER (WHERE (discount_pct IS NULL OR isnan(discount_pct))) AS m10, count(DISTINCT CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS d11, count(*) FILTER (WHERE (total_amount IS NULL OR isnan(total_amount))) AS m11, count(DISTINCT is_member) AS d12, count(*) FILTER (WHERE is_member IS NULL) AS m12, count(DISTINCT currency) AS d13, count(*) FILTER (WHERE currency IS NULL) AS m13, count(DISTINCT guest_email) AS d14, count(*) FILTER (WHERE guest_email IS NULL) AS m14, count(DISTINCT special_requests) AS d15, count(*) FILTER (WHERE special_requests IS NULL) AS m15, count(DISTINCT rating) AS d16, count(*) FILTER (WHERE rating IS NULL) AS m16, count(DISTINCT tags) AS d17, count(*) FILTER (WHERE tags IS NULL) AS m17 FROM bookings),
b AS (SELECT CAST(coalesce(sum(octet_length(encode(booking_ref))), 0) + 8 * count(guest_id) + coalesce(sum(octet_length(encode(property_code))), 0) + coalesce(sum(octet_length(encode(room_type))), 0) + coalesce(sum(octet_length(encode(channel))), 0) + 8 * count(booked_at) + coalesce(sum(octet_length(encode(checkin_date))), 0) + 8 * count(nights) + 4 * count(guests) + 8 * count(nightly_rate) + 8 * count(discount_pct) + 8 * count(total_amount) + coalesce(sum(octet_length(encode(is_member))), 0) + coalesce(sum(octet_length(encode(currency))), 0) + coalesce(sum(octet_length(encode(guest_email))), 0) + coalesce(sum(octet_length(encode(special_requests))), 0) + coalesce(sum(octet_length(encode(rating))), 0) + coalesce(sum(list_sum(list_transform(tags, lambda x: coalesce(octet_length(encode(x)), 0)))), 0) AS BIGINT) AS bytes FROM bookings),
g AS (SELECT sum(cnt - 1) AS dup FROM (SELECT count(*) AS cnt FROM bookings GROUP BY booking_ref, guest_id, property_code, room_type, channel, booked_at, checkin_date, CASE WHEN isnan(nights) THEN NULL ELSE nights END, guests, CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END, CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END, is_member, currency, guest_email, special_requests, rating, tags)),
r AS (SELECT n AS rows, 18 AS columns, 6 AS numeric, 10 AS categorical, 1 AS datetime, 1 AS other,
      CAST(dup AS BIGINT) AS duplicate_rows, round(bytes / 1048576.0, 2) AS memory_mib, list_filter([CASE WHEN d0 > 0.5 * n THEN 'booking_ref' END, CASE WHEN d2 > 0.5 * n THEN 'property_code' END, CASE WHEN d3 > 0.5 * n THEN 'room_type' END, CASE WHEN d4 > 0.5 * n THEN 'channel' END, CASE WHEN d6 > 0.5 * n THEN 'checkin_date' END, CASE WHEN d12 > 0.5 * n THEN 'is_member' END, CASE WHEN d13 > 0.5 * n THEN 'currency' END, CASE WHEN d14 > 0.5 * n THEN 'guest_email' END, CASE WHEN d15 > 0.5 * n THEN 'special_requests' END, CASE WHEN d16 > 0.5 * n THEN 'rating' END], lambda x: x IS NOT NULL) AS high_cardinality, list_filter([CASE WHEN m0 = 0 AND d0 = n THEN 'booking_ref' END, CASE WHEN m1 = 0 AND d1 = n THEN 'guest_id' END, CASE WHEN m2 = 0 AND d2 = n THEN 'property_code' END, CASE WHEN m3 = 0 AND d3 = n THEN 'room_type' END, CASE WHEN m4 = 0 AND d4 = n THEN 'channel' END, CASE WHEN m5 = 0 AND d5 = n THEN 'booked_at' END, CASE WHEN m6 = 0 AND d6 = n THEN 'checkin_date' END, CASE WHEN m7 = 0 AND d7 = n THEN 'nights' END, CASE WHEN m8 = 0 AND d8 = n THEN 'guests' END, CASE WHEN m9 = 0 AND d9 = n THEN 'nightly_rate' END, CASE WHEN m10 = 0 AND d10 = n THEN 'discount_pct' END, CASE WHEN m11 = 0 AND d11 = n THEN 'total_amount' END, CASE WHEN m12 = 0 AND d12 = n THEN 'is_member' END, CASE WHEN m13 = 0 AND d13 = n THEN 'currency' END, CASE WHEN m14 = 0 AND d14 = n THEN 'guest_email' END, CASE WHEN m15 = 0 AND d15 = n THEN 'special_requests' END, CASE WHEN m16 = 0 AND d16 = n THEN 'rating' END, CASE WHEN m17 = 0 AND d17 = n THEN 'tags' END], lambda x: x IS NOT NULL) AS candidate_keys, list_filter([CASE WHEN d0 = 1 THEN 'booking_ref' END, CASE WHEN d1 = 1 THEN 'guest_id' END, CASE WHEN d2 = 1 THEN 'property_code' END, CASE WHEN d3 = 1 THEN 'room_type' END, CASE WHEN d4 = 1 THEN 'channel' END, CASE WHEN d5 = 1 THEN 'booked_at' END, CASE WHEN d6 = 1 THEN 'checkin_date' END, CASE WHEN d7 = 1 THEN 'nights' END, CASE WHEN d8 = 1 THEN 'guests' END, CASE WHEN d9 = 1 THEN 'nightly_rate' END, CASE WHEN d10 = 1 THEN 'discount_pct' END, CASE WHEN d11 = 1 THEN 'total_amount' END, CASE WHEN d12 = 1 THEN 'is_member' END, CASE WHEN d13 = 1 THEN 'currency' END, CASE WHEN d14 = 1 THEN 'guest_email' END, CASE WHEN d15 = 1 THEN 'special_requests' END, CASE WHEN d16 = 1 THEN 'rating' END, CASE WHEN d17 = 1 THEN 'tags' END], lambda x: x IS NOT NULL) AS constant_columns FROM s, b, g)
SELECT *, list_filter([CASE WHEN memory_mib > 100 THEN 'large_table' END, CASE WHEN duplicate_rows > 0.05 * rows THEN 'many_duplicates' END,
  CASE WHEN len(constant_columns) > 0 THEN 'constant_columns' END, CASE WHEN len(high_cardinality) > 0 THEN 'high_cardinality' END], lambda x: x IS NOT NULL) AS warnings FROM r
