-- String columns of bookings with nulls filled by the column's mode.
SELECT row_pos, coalesce(booking_ref, (SELECT booking_ref FROM bookings WHERE booking_ref IS NOT NULL GROUP BY booking_ref ORDER BY count(*) DESC, booking_ref LIMIT 1), 'Unknown') AS booking_ref, coalesce(property_code, (SELECT property_code FROM bookings WHERE property_code IS NOT NULL GROUP BY property_code ORDER BY count(*) DESC, property_code LIMIT 1), 'Unknown') AS property_code, coalesce(room_type, (SELECT room_type FROM bookings WHERE room_type IS NOT NULL GROUP BY room_type ORDER BY count(*) DESC, room_type LIMIT 1), 'Unknown') AS room_type, coalesce(channel, (SELECT channel FROM bookings WHERE channel IS NOT NULL GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1), 'Unknown') AS channel, coalesce(checkin_date, (SELECT checkin_date FROM bookings WHERE checkin_date IS NOT NULL GROUP BY checkin_date ORDER BY count(*) DESC, checkin_date LIMIT 1), 'Unknown') AS checkin_date, coalesce(is_member, (SELECT is_member FROM bookings WHERE is_member IS NOT NULL GROUP BY is_member ORDER BY count(*) DESC, is_member LIMIT 1), 'Unknown') AS is_member, coalesce(currency, (SELECT currency FROM bookings WHERE currency IS NOT NULL GROUP BY currency ORDER BY count(*) DESC, currency LIMIT 1), 'Unknown') AS currency, coalesce(guest_email, (SELECT guest_email FROM bookings WHERE guest_email IS NOT NULL GROUP BY guest_email ORDER BY count(*) DESC, guest_email LIMIT 1), 'Unknown') AS guest_email, coalesce(special_requests, (SELECT special_requests FROM bookings WHERE special_requests IS NOT NULL GROUP BY special_requests ORDER BY count(*) DESC, special_requests LIMIT 1), 'Unknown') AS special_requests, coalesce(rating, (SELECT rating FROM bookings WHERE rating IS NOT NULL GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1), 'Unknown') AS rating FROM bookings
