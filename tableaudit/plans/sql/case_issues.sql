-- String columns of bookings where values differ only in case.
SELECT 'booking_ref' AS column_name, count(DISTINCT booking_ref) AS unique_original, count(DISTINCT lower(booking_ref)) AS unique_normalized, count(DISTINCT booking_ref) - count(DISTINCT lower(booking_ref)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(booking_ref)) < count(DISTINCT booking_ref)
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
SELECT 'rating' AS column_name, count(DISTINCT rating) AS unique_original, count(DISTINCT lower(rating)) AS unique_normalized, count(DISTINCT rating) - count(DISTINCT lower(rating)) AS potential_duplicates FROM bookings HAVING count(DISTINCT lower(rating)) < count(DISTINCT rating)
