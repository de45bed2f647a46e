-- One-row roll-up of the text inconsistency findings of bookings.
WITH s AS (SELECT (SELECT CAST(count(*) AS INTEGER) FROM (SELECT 'booking_ref' AS column_name, count(*) FILTER (WHERE regexp_matches(booking_ref, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(booking_ref, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(booking_ref), 2) AS percentage, list(booking_ref ORDER BY row_pos) FILTER (WHERE regexp_matches(booking_ref, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(booking_ref, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0
UNION ALL
SELECT 'property_code' AS column_name, count(*) FILTER (WHERE regexp_matches(property_code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(property_code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(property_code), 2) AS percentage, list(property_code ORDER BY row_pos) FILTER (WHERE regexp_matches(property_code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(property_code, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0
UNION ALL
SELECT 'room_type' AS column_name, count(*) FILTER (WHERE regexp_matches(room_type, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(room_type, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(room_type), 2) AS percentage, list(room_type ORDER BY row_pos) FILTER (WHERE regexp_matches(room_type, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(room_type, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0
UNION ALL
SELECT 'channel' AS column_name, count(*) FILTER (WHERE regexp_matches(channel, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(channel, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(channel), 2) AS percentage, list(channel ORDER BY row_pos) FILTER (WHERE regexp_matches(channel, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(channel, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0
UNION ALL
SELECT 'checkin_date' AS column_name, count(*) FILTER (WHERE regexp_matches(checkin_date, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(checkin_date, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(checkin_date), 2) AS percentage, list(checkin_date ORDER BY row_pos) FILTER (WHERE regexp_matches(checkin_date, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(checkin_date, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0
UNION ALL
SELECT 'is_member' AS column_name, count(*) FILTER (WHERE regexp_matches(is_member, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(is_member, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(is_member), 2) AS percentage, list(is_member ORDER BY row_pos) FILTER (WHERE regexp_matches(is_member, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(is_member, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0
UNION ALL
SELECT 'currency' AS column_name, count(*) FILTER (WHERE regexp_matches(currency, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(currency, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(currency), 2) AS percentage, list(currency ORDER BY row_pos) FILTER (WHERE regexp_matches(currency, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(currency, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0
UNION ALL
SELECT 'guest_email' AS column_name, count(*) FILTER (WHERE regexp_matches(guest_email, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(guest_email, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(guest_email), 2) AS percentage, list(guest_email ORDER BY row_pos) FILTER (WHERE regexp_matches(guest_email, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(guest_email, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0
UNION ALL
SELECT 'special_requests' AS column_name, count(*) FILTER (WHERE regexp_matches(special_requests, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(special_requests, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(special_requests), 2) AS percentage, list(special_requests ORDER BY row_pos) FILTER (WHERE regexp_matches(special_requests, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(special_requests, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0
UNION ALL
SELECT 'rating' AS column_name, count(*) FILTER (WHERE regexp_matches(rating, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(rating, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) / count(rating), 2) AS percentage, list(rating ORDER BY row_pos) FILTER (WHERE regexp_matches(rating, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(rating, '^[\s\x0b\x1c-\x1f\x85\p{Z}]|[\s\x0b\x1c-\x1f\x85\p{Z}]$')) > 0)) AS whitespace_findings, (SELECT CAST(count(*) AS INTEGER) FROM (SELECT 'booking_ref' AS column_name, count(DISTINCT booking_ref) AS unique_original, count(DISTINCT lower(booking_ref)) AS unique_normalized, count(DISTINCT booking_ref) - count(DISTINCT lower(booking_ref)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(booking_ref)) < count(DISTINCT booking_ref)
UNION ALL
SELECT 'property_code' AS column_name, count(DISTINCT property_code) AS unique_original, count(DISTINCT lower(property_code)) AS unique_normalized, count(DISTINCT property_code) - count(DISTINCT lower(property_code)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(property_code)) < count(DISTINCT property_code)
UNION ALL
SELECT 'room_type' AS column_name, count(DISTINCT room_type) AS unique_original, count(DISTINCT lower(room_type)) AS unique_normalized, count(DISTINCT room_type) - count(DISTINCT lower(room_type)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(room_type)) < count(DISTINCT room_type)
UNION ALL
SELECT 'channel' AS column_name, count(DISTINCT channel) AS unique_original, count(DISTINCT lower(channel)) AS unique_normalized, count(DISTINCT channel) - count(DISTINCT lower(channel)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(channel)) < count(DISTINCT channel)
UNION ALL
SELECT 'checkin_date' AS column_name, count(DISTINCT checkin_date) AS unique_original, count(DISTINCT lower(checkin_date)) AS unique_normalized, count(DISTINCT checkin_date) - count(DISTINCT lower(checkin_date)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(checkin_date)) < count(DISTINCT checkin_date)
UNION ALL
SELECT 'is_member' AS column_name, count(DISTINCT is_member) AS unique_original, count(DISTINCT lower(is_member)) AS unique_normalized, count(DISTINCT is_member) - count(DISTINCT lower(is_member)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(is_member)) < count(DISTINCT is_member)
UNION ALL
SELECT 'currency' AS column_name, count(DISTINCT currency) AS unique_original, count(DISTINCT lower(currency)) AS unique_normalized, count(DISTINCT currency) - count(DISTINCT lower(currency)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(currency)) < count(DISTINCT currency)
UNION ALL
SELECT 'guest_email' AS column_name, count(DISTINCT guest_email) AS unique_original, count(DISTINCT lower(guest_email)) AS unique_normalized, count(DISTINCT guest_email) - count(DISTINCT lower(guest_email)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(guest_email)) < count(DISTINCT guest_email)
UNION ALL
SELECT 'special_requests' AS column_name, count(DISTINCT special_requests) AS unique_original, count(DISTINCT lower(special_requests)) AS unique_normalized, count(DISTINCT special_requests) - count(DISTINCT lower(special_requests)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(special_requests)) < count(DISTINCT special_requests)
UNION ALL
SELECT 'rating' AS column_name, count(DISTINCT rating) AS unique_original, count(DISTINCT lower(rating)) AS unique_normalized, count(DISTINCT rating) - count(DISTINCT lower(rating)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(rating)) < count(DISTINCT rating))) AS case_findings, (SELECT CAST(count(*) AS INTEGER) FROM (SELECT 'booking_ref' AS column_name, count(*) FILTER (WHERE regexp_matches(booking_ref, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(booking_ref, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(booking_ref), 2) AS percentage, list(booking_ref ORDER BY row_pos) FILTER (WHERE regexp_matches(booking_ref, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(booking_ref, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0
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
SELECT 'rating' AS column_name, count(*) FILTER (WHERE regexp_matches(rating, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(rating, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) / count(rating), 2) AS percentage, list(rating ORDER BY row_pos) FILTER (WHERE regexp_matches(rating, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]'))[1:3] AS examples FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(rating, '[^a-zA-Z0-9\s\x0b\x1c-\x1f\x85\p{Z}]')) > 0)) AS special_char_findings,
 (SELECT CAST(count(*) AS INTEGER) FROM (SELECT 'booking_ref' AS column_name, count(*) FILTER (WHERE regexp_matches(booking_ref, '[a-zA-Z]') AND regexp_matches(booking_ref, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(booking_ref, '[a-zA-Z]') AND regexp_matches(booking_ref, '\p{Nd}')) / count(booking_ref), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(booking_ref, '[a-zA-Z]') AND regexp_matches(booking_ref, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(booking_ref, '[a-zA-Z]') AND regexp_matches(booking_ref, '\p{Nd}')) < 0.9 * count(booking_ref)
UNION ALL
SELECT 'property_code' AS column_name, count(*) FILTER (WHERE regexp_matches(property_code, '[a-zA-Z]') AND regexp_matches(property_code, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(property_code, '[a-zA-Z]') AND regexp_matches(property_code, '\p{Nd}')) / count(property_code), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(property_code, '[a-zA-Z]') AND regexp_matches(property_code, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(property_code, '[a-zA-Z]') AND regexp_matches(property_code, '\p{Nd}')) < 0.9 * count(property_code)
UNION ALL
SELECT 'room_type' AS column_name, count(*) FILTER (WHERE regexp_matches(room_type, '[a-zA-Z]') AND regexp_matches(room_type, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(room_type, '[a-zA-Z]') AND regexp_matches(room_type, '\p{Nd}')) / count(room_type), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(room_type, '[a-zA-Z]') AND regexp_matches(room_type, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(room_type, '[a-zA-Z]') AND regexp_matches(room_type, '\p{Nd}')) < 0.9 * count(room_type)
UNION ALL
SELECT 'channel' AS column_name, count(*) FILTER (WHERE regexp_matches(channel, '[a-zA-Z]') AND regexp_matches(channel, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(channel, '[a-zA-Z]') AND regexp_matches(channel, '\p{Nd}')) / count(channel), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(channel, '[a-zA-Z]') AND regexp_matches(channel, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(channel, '[a-zA-Z]') AND regexp_matches(channel, '\p{Nd}')) < 0.9 * count(channel)
UNION ALL
SELECT 'checkin_date' AS column_name, count(*) FILTER (WHERE regexp_matches(checkin_date, '[a-zA-Z]') AND regexp_matches(checkin_date, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(checkin_date, '[a-zA-Z]') AND regexp_matches(checkin_date, '\p{Nd}')) / count(checkin_date), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(checkin_date, '[a-zA-Z]') AND regexp_matches(checkin_date, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(checkin_date, '[a-zA-Z]') AND regexp_matches(checkin_date, '\p{Nd}')) < 0.9 * count(checkin_date)
UNION ALL
SELECT 'is_member' AS column_name, count(*) FILTER (WHERE regexp_matches(is_member, '[a-zA-Z]') AND regexp_matches(is_member, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(is_member, '[a-zA-Z]') AND regexp_matches(is_member, '\p{Nd}')) / count(is_member), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(is_member, '[a-zA-Z]') AND regexp_matches(is_member, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(is_member, '[a-zA-Z]') AND regexp_matches(is_member, '\p{Nd}')) < 0.9 * count(is_member)
UNION ALL
SELECT 'currency' AS column_name, count(*) FILTER (WHERE regexp_matches(currency, '[a-zA-Z]') AND regexp_matches(currency, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(currency, '[a-zA-Z]') AND regexp_matches(currency, '\p{Nd}')) / count(currency), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(currency, '[a-zA-Z]') AND regexp_matches(currency, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(currency, '[a-zA-Z]') AND regexp_matches(currency, '\p{Nd}')) < 0.9 * count(currency)
UNION ALL
SELECT 'guest_email' AS column_name, count(*) FILTER (WHERE regexp_matches(guest_email, '[a-zA-Z]') AND regexp_matches(guest_email, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(guest_email, '[a-zA-Z]') AND regexp_matches(guest_email, '\p{Nd}')) / count(guest_email), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(guest_email, '[a-zA-Z]') AND regexp_matches(guest_email, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(guest_email, '[a-zA-Z]') AND regexp_matches(guest_email, '\p{Nd}')) < 0.9 * count(guest_email)
UNION ALL
SELECT 'special_requests' AS column_name, count(*) FILTER (WHERE regexp_matches(special_requests, '[a-zA-Z]') AND regexp_matches(special_requests, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(special_requests, '[a-zA-Z]') AND regexp_matches(special_requests, '\p{Nd}')) / count(special_requests), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(special_requests, '[a-zA-Z]') AND regexp_matches(special_requests, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(special_requests, '[a-zA-Z]') AND regexp_matches(special_requests, '\p{Nd}')) < 0.9 * count(special_requests)
UNION ALL
SELECT 'rating' AS column_name, count(*) FILTER (WHERE regexp_matches(rating, '[a-zA-Z]') AND regexp_matches(rating, '\p{Nd}')) AS count, round(100.0 * count(*) FILTER (WHERE regexp_matches(rating, '[a-zA-Z]') AND regexp_matches(rating, '\p{Nd}')) / count(rating), 2) AS percentage FROM bookings HAVING count(*) FILTER (WHERE regexp_matches(rating, '[a-zA-Z]') AND regexp_matches(rating, '\p{Nd}')) > 0 AND count(*) FILTER (WHERE regexp_matches(rating, '[a-zA-Z]') AND regexp_matches(rating, '\p{Nd}')) < 0.9 * count(rating))) AS mixed_alnum_findings, (SELECT CAST(count(*) AS INTEGER) FROM (WITH l AS (SELECT 'booking_ref' AS column_name, booking_ref AS value FROM bookings
UNION ALL
SELECT 'property_code' AS column_name, property_code AS value FROM bookings
UNION ALL
SELECT 'room_type' AS column_name, room_type AS value FROM bookings
UNION ALL
SELECT 'channel' AS column_name, channel AS value FROM bookings
UNION ALL
SELECT 'checkin_date' AS column_name, checkin_date AS value FROM bookings
UNION ALL
SELECT 'is_member' AS column_name, is_member AS value FROM bookings
UNION ALL
SELECT 'currency' AS column_name, currency AS value FROM bookings
UNION ALL
SELECT 'guest_email' AS column_name, guest_email AS value FROM bookings
UNION ALL
SELECT 'special_requests' AS column_name, special_requests AS value FROM bookings
UNION ALL
SELECT 'rating' AS column_name, rating AS value FROM bookings),
c AS (SELECT column_name, value, count(*) AS cnt FROM l WHERE value IS NOT NULL GROUP BY ALL),
s AS (SELECT column_name, count(*) AS total_unique, count(*) FILTER (WHERE cnt < 5) AS rare_count, list(value ORDER BY cnt DESC, value) FILTER (WHERE cnt < 5)[1:5] AS example_values, list(cnt ORDER BY cnt DESC, value) FILTER (WHERE cnt < 5)[1:5] AS example_counts FROM c GROUP BY column_name)
SELECT column_name, rare_count, total_unique, round(100.0 * rare_count / total_unique, 2) AS percentage_rare, example_values, example_counts FROM s WHERE rare_count > 0 AND rare_count < 0.5 * total_unique)) AS rare_findings, (SELECT CAST(count(*) AS INTEGER) FROM (SELECT 'booking_ref' AS column_name, CAST(min(length(booking_ref)) AS INTEGER) AS min_length, CAST(max(length(booking_ref)) AS INTEGER) AS max_length, round(avg(length(booking_ref)), 2) AS mean_length, round(stddev_samp(length(booking_ref)), 2) AS std_length FROM bookings HAVING stddev_samp(length(booking_ref)) > 0.5 * avg(length(booking_ref)) AND count(DISTINCT booking_ref) > 10
UNION ALL
SELECT 'property_code' AS column_name, CAST(min(length(property_code)) AS INTEGER) AS min_length, CAST(max(length(property_code)) AS INTEGER) AS max_length, round(avg(length(property_code)), 2) AS mean_length, round(stddev_samp(length(property_code)), 2) AS std_length FROM bookings HAVING stddev_samp(length(property_code)) > 0.5 * avg(length(property_code)) AND count(DISTINCT property_code) > 10
UNION ALL
SELECT 'room_type' AS column_name, CAST(min(length(room_type)) AS INTEGER) AS min_length, CAST(max(length(room_type)) AS INTEGER) AS max_length, round(avg(length(room_type)), 2) AS mean_length, round(stddev_samp(length(room_type)), 2) AS std_length FROM bookings HAVING stddev_samp(length(room_type)) > 0.5 * avg(length(room_type)) AND count(DISTINCT room_type) > 10
UNION ALL
SELECT 'channel' AS column_name, CAST(min(length(channel)) AS INTEGER) AS min_length, CAST(max(length(channel)) AS INTEGER) AS max_length, round(avg(length(channel)), 2) AS mean_length, round(stddev_samp(length(channel)), 2) AS std_length FROM bookings HAVING stddev_samp(length(channel)) > 0.5 * avg(length(channel)) AND count(DISTINCT channel) > 10
UNION ALL
SELECT 'checkin_date' AS column_name, CAST(min(length(checkin_date)) AS INTEGER) AS min_length, CAST(max(length(checkin_date)) AS INTEGER) AS max_length, round(avg(length(checkin_date)), 2) AS mean_length, round(stddev_samp(length(checkin_date)), 2) AS std_length FROM bookings HAVING stddev_samp(length(checkin_date)) > 0.5 * avg(length(checkin_date)) AND count(DISTINCT checkin_date) > 10
UNION ALL
SELECT 'is_member' AS column_name, CAST(min(length(is_member)) AS INTEGER) AS min_length, CAST(max(length(is_member)) AS INTEGER) AS max_length, round(avg(length(is_member)), 2) AS mean_length, round(stddev_samp(length(is_member)), 2) AS std_length FROM bookings HAVING stddev_samp(length(is_member)) > 0.5 * avg(length(is_member)) AND count(DISTINCT is_member) > 10
UNION ALL
SELECT 'currency' AS column_name, CAST(min(length(currency)) AS INTEGER) AS min_length, CAST(max(length(currency)) AS INTEGER) AS max_length, round(avg(length(currency)), 2) AS mean_length, round(stddev_samp(length(currency)), 2) AS std_length FROM bookings HAVING stddev_samp(length(currency)) > 0.5 * avg(length(currency)) AND count(DISTINCT currency) > 10
UNION ALL
SELECT 'guest_email' AS column_name, CAST(min(length(guest_email)) AS INTEGER) AS min_length, CAST(max(length(guest_email)) AS INTEGER) AS max_length, round(avg(length(guest_email)), 2) AS mean_length, round(stddev_samp(length(guest_email)), 2) AS std_length FROM bookings HAVING stddev_samp(length(guest_email)) > 0.5 * avg(length(guest_email)) AND count(DISTINCT guest_email) > 10
UNION ALL
SELECT 'special_requests' AS column_name, CAST(min(length(special_requests)) AS INTEGER) AS min_length, CAST(max(length(special_requests)) AS INTEGER) AS max_length, round(avg(length(special_requests)), 2) AS mean_length, round(stddev_samp(length(special_requests)), 2) AS std_length FROM bookings HAVING stddev_samp(length(special_requests)) > 0.5 * avg(length(special_requests)) AND count(DISTINCT special_requests) > 10
UNION ALL
SELECT 'rating' AS column_name, CAST(min(length(rating)) AS INTEGER) AS min_length, CAST(max(length(rating)) AS INTEGER) AS max_length, round(avg(length(rating)), 2) AS mean_length, round(stddev_samp(length(rating)), 2) AS std_length FROM bookings HAVING stddev_samp(length(rating)) > 0.5 * avg(length(rating)) AND count(DISTINCT rating) > 10)) AS length_findings)
SELECT *, CAST(whitespace_findings + case_findings + special_char_findings + mixed_alnum_findings + rare_findings AS INTEGER) AS issue_count,
 CASE WHEN whitespace_findings + case_findings + special_char_findings + mixed_alnum_findings + rare_findings = 0 THEN 'None'
      WHEN whitespace_findings + case_findings + special_char_findings + mixed_alnum_findings + rare_findings <= 2 THEN 'Low'
      WHEN whitespace_findings + case_findings + special_char_findings + mixed_alnum_findings + rare_findings <= 5 THEN 'Medium' ELSE 'High' END AS severity FROM s
