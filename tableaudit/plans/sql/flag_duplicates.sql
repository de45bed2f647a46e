-- Every bookings row with _is_duplicate: an equal row has a smaller row_pos.
SELECT row_pos, booking_ref, guest_id, property_code, room_type, channel, booked_at, checkin_date, nights, guests, nightly_rate, discount_pct, total_amount, is_member, currency, guest_email, special_requests, rating, tags, row_number() OVER (PARTITION BY booking_ref, guest_id, property_code, room_type, channel, booked_at, checkin_date, CASE WHEN isnan(nights) THEN NULL ELSE nights END, guests, CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END, CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END, is_member, currency, guest_email, special_requests, rating, tags ORDER BY row_pos) > 1 AS _is_duplicate FROM bookings
