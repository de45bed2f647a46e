-- row_pos and the numeric columns of bookings.
SELECT row_pos, guest_id, nights, guests, nightly_rate, discount_pct, total_amount FROM bookings
