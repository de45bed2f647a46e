-- Automatic duplicate strategy on bookings: remove at Medium or High duplication, else flag.
WITH f AS (SELECT row_pos, row_number() OVER (PARTITION BY booking_ref, guest_id, property_code, room_type, channel, booked_at, checkin_date, CASE WHEN isnan(nights) THEN NULL ELSE nights END, guests, CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END, CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END, is_member, currency, guest_email, special_requests, rating, tags ORDER BY row_pos) > 1 AS dup FROM bookings),
p AS (SELECT 100.0 * count(*) FILTER (WHERE dup) / count(*) AS pct FROM f)
SELECT row_pos, CASE WHEN pct >= 1 THEN 'remove' ELSE 'flag' END AS applied, CASE WHEN pct >= 1 THEN false ELSE dup END AS is_duplicate FROM f, p WHERE pct < 1 OR NOT dup
