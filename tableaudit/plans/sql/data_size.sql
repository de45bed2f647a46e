-- Logical bytes per column of bookings and in total.
WITH p AS (SELECT 'row_pos' AS column_name, CAST(8 * count(row_pos) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'booking_ref' AS column_name, CAST(coalesce(sum(octet_length(encode(booking_ref))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'guest_id' AS column_name, CAST(8 * count(guest_id) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'property_code' AS column_name, CAST(coalesce(sum(octet_length(encode(property_code))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'room_type' AS column_name, CAST(coalesce(sum(octet_length(encode(room_type))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'channel' AS column_name, CAST(coalesce(sum(octet_length(encode(channel))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'booked_at' AS column_name, CAST(8 * count(booked_at) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'checkin_date' AS column_name, CAST(coalesce(sum(octet_length(encode(checkin_date))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'nights' AS column_name, CAST(8 * count(nights) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'guests' AS column_name, CAST(4 * count(guests) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'nightly_rate' AS column_name, CAST(8 * count(nightly_rate) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'discount_pct' AS column_name, CAST(8 * count(discount_pct) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'total_amount' AS column_name, CAST(8 * count(total_amount) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'is_member' AS column_name, CAST(coalesce(sum(octet_length(encode(is_member))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'currency' AS column_name, CAST(coalesce(sum(octet_length(encode(currency))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'guest_email' AS column_name, CAST(coalesce(sum(octet_length(encode(guest_email))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'special_requests' AS column_name, CAST(coalesce(sum(octet_length(encode(special_requests))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'rating' AS column_name, CAST(coalesce(sum(octet_length(encode(rating))), 0) AS BIGINT) AS bytes FROM bookings
UNION ALL
SELECT 'tags' AS column_name, CAST(coalesce(sum(list_sum(list_transform(tags, lambda x: coalesce(octet_length(encode(x)), 0)))), 0) AS BIGINT) AS bytes FROM bookings),
t AS (SELECT * FROM p UNION ALL SELECT '_total', CAST(sum(bytes) AS BIGINT) FROM p)
SELECT column_name, bytes, round(bytes / 1048576.0, 2) AS mib FROM t
