-- String columns of bookings whose value lengths vary widely.
SELECT 'booking_ref' AS column_name, CAST(min(length(booking_ref)) AS INTEGER) AS min_length, CAST(max(length(booking_ref)) AS INTEGER) AS max_length, round(avg(length(booking_ref)), 2) AS mean_length, round(stddev_samp(length(booking_ref)), 2) AS std_length FROM bookings HAVING stddev_samp(length(booking_ref)) > 0.5 * avg(length(booking_ref)) AND count(DISTINCT booking_ref) > 10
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
SELECT 'rating' AS column_name, CAST(min(length(rating)) AS INTEGER) AS min_length, CAST(max(length(rating)) AS INTEGER) AS max_length, round(avg(length(rating)), 2) AS mean_length, round(stddev_samp(length(rating)), 2) AS std_length FROM bookings HAVING stddev_samp(length(rating)) > 0.5 * avg(length(rating)) AND count(DISTINCT rating) > 10
