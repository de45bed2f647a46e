-- Values of bookings with characters other than ASCII letters, digits and white space.
SELECT 'booking_ref' AS column_name, count(*) FILTER (WHERE regexp_matches(booking_ref, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(booking_ref, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(booking_ref), 2) AS percentage, list(booking_ref ORDER BY row_pos) FILTER (WHERE regexp_matches(booking_ref, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(booking_ref, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
UNION ALL
SELECT 'property_code' AS column_name, count(*) FILTER (WHERE regexp_matches(property_code, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(property_code, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(property_code), 2) AS percentage, list(property_code ORDER BY row_pos) FILTER (WHERE regexp_matches(property_code, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(property_code, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
UNION ALL
SELECT 'room_type' AS column_name, count(*) FILTER (WHERE regexp_matches(room_type, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(room_type, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(room_type), 2) AS percentage, list(room_type ORDER BY row_pos) FILTER (WHERE regexp_matches(room_type, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(room_type, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
UNION ALL
SELECT 'channel' AS column_name, count(*) FILTER (WHERE regexp_matches(channel, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(channel, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(channel), 2) AS percentage, list(channel ORDER BY row_pos) FILTER (WHERE regexp_matches(channel, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(channel, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
UNION ALL
SELECT 'checkin_date' AS column_name, count(*) FILTER (WHERE regexp_matches(checkin_date, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(checkin_date, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(checkin_date), 2) AS percentage, list(checkin_date ORDER BY row_pos) FILTER (WHERE regexp_matches(checkin_date, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(checkin_date, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
UNION ALL
SELECT 'is_member' AS column_name, count(*) FILTER (WHERE regexp_matches(is_member, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(is_member, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(is_member), 2) AS percentage, list(is_member ORDER BY row_pos) FILTER (WHERE regexp_matches(is_member, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(is_member, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
UNION ALL
SELECT 'currency' AS column_name, count(*) FILTER (WHERE regexp_matches(currency, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(currency, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(currency), 2) AS percentage, list(currency ORDER BY row_pos) FILTER (WHERE regexp_matches(currency, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(currency, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
UNION ALL
SELECT 'guest_email' AS column_name, count(*) FILTER (WHERE regexp_matches(guest_email, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(guest_email, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(guest_email), 2) AS percentage, list(guest_email ORDER BY row_pos) FILTER (WHERE regexp_matches(guest_email, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(guest_email, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
UNION ALL
SELECT 'special_requests' AS column_name, count(*) FILTER (WHERE regexp_matches(special_requests, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(special_requests, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(special_requests), 2) AS percentage, list(special_requests ORDER BY row_pos) FILTER (WHERE regexp_matches(special_requests, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(special_requests, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
UNION ALL
SELECT 'rating' AS column_name, count(*) FILTER (WHERE regexp_matches(rating, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(rating, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(rating), 2) AS percentage, list(rating ORDER BY row_pos) FILTER (WHERE regexp_matches(rating, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(rating, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
