-- bookings without its constant columns.
SELECT row_pos, booking_ref, guest_id, property_code, room_type, channel, booked_at, checkin_date, nights, guests, nightly_rate, discount_pct, total_amount, is_member, guest_email, special_requests, rating, tags FROM bookings
