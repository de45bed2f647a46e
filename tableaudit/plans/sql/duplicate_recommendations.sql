-- Advice codes on duplicate rows of bookings.
WITH b AS (SELECT count(*) AS cnt FROM bookings GROUP BY booking_ref, guest_id, property_code, room_type, channel, booked_at, checkin_date, CASE WHEN isnan(nights) THEN NULL ELSE nights END, guests, CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END, CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END, is_member, currency, guest_email, special_requests, rating, tags),
a AS (SELECT count(*) AS cnt FROM bookings GROUP BY booking_ref, property_code, room_type, channel, booked_at, checkin_date, CASE WHEN isnan(nights) THEN NULL ELSE nights END, guests, CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END, CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END, is_member, currency, guest_email, special_requests, rating, tags),
s AS (SELECT sum(cnt - 1) AS dup, sum(cnt) AS n FROM b),
m AS (SELECT coalesce(sum(cnt) FILTER (WHERE cnt >= 2), 0) AS members FROM a),
l AS (SELECT CASE WHEN dup = 0 THEN ['no_duplicates'] WHEN 100.0 * dup / n < 1 THEN ['remove_safely'] WHEN 100.0 * dup / n < 5 THEN ['review_duplicates'] ELSE ['investigate_source', 'check_legitimacy'] END
   || CASE WHEN members > dup THEN ['subset_dedup'] ELSE [] END AS advice FROM s, m)
SELECT CAST(i AS INTEGER) AS seq, advice[i] AS advice FROM l, range(1, len(advice) + 1) t(i)
