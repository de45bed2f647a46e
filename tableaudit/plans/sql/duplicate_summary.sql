-- Exact duplicate rows of bookings (all columns but row_pos) and their severity.
WITH g AS (SELECT count(*) AS cnt FROM bookings GROUP BY booking_ref, guest_id, property_code, room_type, channel, booked_at, checkin_date, CASE WHEN isnan(nights) THEN NULL ELSE nights END, guests, CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END, CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END, is_member, currency, guest_email, special_requests, rating, tags),
s AS (SELECT sum(cnt) AS total_rows, sum(cnt - 1) AS duplicate_count FROM g)
SELECT total_rows, duplicate_count, total_rows - duplicate_count AS unique_rows, round(100.0 * duplicate_count / total_rows, 2) AS duplicate_percent,
 CASE WHEN duplicate_count = 0 THEN 'None' WHEN 100.0 * duplicate_count / total_rows < 1 THEN 'Low' WHEN 100.0 * duplicate_count / total_rows < 5 THEN 'Medium' ELSE 'High' END AS severity FROM s
