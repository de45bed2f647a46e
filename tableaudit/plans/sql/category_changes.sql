-- Categories of bookings text columns that appeared or vanished against the baseline.
WITH t AS (SELECT * FROM (SELECT 'booking_ref' AS column_name, 0 AS side, booking_ref AS value FROM bookings_baseline UNION ALL SELECT 'booking_ref', 1, booking_ref FROM bookings
UNION ALL
SELECT 'property_code' AS column_name, 0 AS side, property_code AS value FROM bookings_baseline UNION ALL SELECT 'property_code', 1, property_code FROM bookings
UNION ALL
SELECT 'room_type' AS column_name, 0 AS side, room_type AS value FROM bookings_baseline UNION ALL SELECT 'room_type', 1, room_type FROM bookings
UNION ALL
SELECT 'channel' AS column_name, 0 AS side, channel AS value FROM bookings_baseline UNION ALL SELECT 'channel', 1, channel FROM bookings
UNION ALL
SELECT 'checkin_date' AS column_name, 0 AS side, checkin_date AS value FROM bookings_baseline UNION ALL SELECT 'checkin_date', 1, checkin_date FROM bookings
UNION ALL
SELECT 'is_member' AS column_name, 0 AS side, is_member AS value FROM bookings_baseline UNION ALL SELECT 'is_member', 1, is_member FROM bookings
UNION ALL
SELECT 'currency' AS column_name, 0 AS side, currency AS value FROM bookings_baseline UNION ALL SELECT 'currency', 1, currency FROM bookings
UNION ALL
SELECT 'guest_email' AS column_name, 0 AS side, guest_email AS value FROM bookings_baseline UNION ALL SELECT 'guest_email', 1, guest_email FROM bookings
UNION ALL
SELECT 'special_requests' AS column_name, 0 AS side, special_requests AS value FROM bookings_baseline UNION ALL SELECT 'special_requests', 1, special_requests FROM bookings
UNION ALL
SELECT 'rating' AS column_name, 0 AS side, rating AS value FROM bookings_baseline UNION ALL SELECT 'rating', 1, rating FROM bookings) WHERE value IS NOT NULL),
v AS (SELECT column_name, value, count(*) FILTER (WHERE side = 0) AS c0, count(*) FILTER (WHERE side = 1) AS c1 FROM t GROUP BY ALL)
SELECT column_name, count(*) FILTER (WHERE c0 > 0) AS old_categories, count(*) FILTER (WHERE c1 > 0) AS new_categories, count(*) FILTER (WHERE c0 = 0) AS new_count, count(*) FILTER (WHERE c1 = 0) AS vanished_count, coalesce(list(value ORDER BY c1 DESC, value) FILTER (WHERE c0 = 0)[1:5], []) AS new_examples, coalesce(list(value ORDER BY c0 DESC, value) FILTER (WHERE c1 = 0)[1:5], []) AS vanished_examples FROM v GROUP BY column_name
