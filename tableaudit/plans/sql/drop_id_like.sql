-- bookings without identifier-like columns.
SELECT row_pos, booking_ref, room_type, channel, booked_at, checkin_date, nights, guests, nightly_rate, discount_pct, total_amount, is_member, currency, guest_email, special_requests, rating, tags FROM bookings
