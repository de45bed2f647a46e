-- Table-level advice on missing data in bookings from four fixed rules.
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE booking_ref IS NULL) AS m0, count(*) FILTER (WHERE guest_id IS NULL) AS m1, count(*) FILTER (WHERE property_code IS NULL) AS m2, count(*) FILTER (WHERE room_type IS NULL) AS m3, count(*) FILTER (WHERE channel IS NULL) AS m4, count(*) FILTER (WHERE booked_at IS NULL) AS m5, count(*) FILTER (WHERE checkin_date IS NULL) AS m6, count(*) FILTER (WHERE (nights IS NULL OR isnan(nights))) AS m7, count(*) FILTER (WHERE guests IS NULL) AS m8, count(*) FILTER (WHERE (nightly_rate IS NULL OR isnan(nightly_rate))) AS m9, count(*) FILTER (WHERE (discount_pct IS NULL OR isnan(discount_pct))) AS m10, count(*) FILTER (WHERE (total_amount IS NULL OR isnan(total_amount))) AS m11, count(*) FILTER (WHERE is_member IS NULL) AS m12, count(*) FILTER (WHERE currency IS NULL) AS m13, count(*) FILTER (WHERE guest_email IS NULL) AS m14, count(*) FILTER (WHERE special_requests IS NULL) AS m15, count(*) FILTER (WHERE rating IS NULL) AS m16, count(*) FILTER (WHERE tags IS NULL) AS m17 FROM bookings),
p AS (SELECT *, round(100.0 * m0 / n, 2) AS p0, round(100.0 * m1 / n, 2) AS p1, round(100.0 * m2 / n, 2) AS p2, round(100.0 * m3 / n, 2) AS p3, round(100.0 * m4 / n, 2) AS p4, round(100.0 * m5 / n, 2) AS p5, round(100.0 * m6 / n, 2) AS p6, round(100.0 * m7 / n, 2) AS p7, round(100.0 * m8 / n, 2) AS p8, round(100.0 * m9 / n, 2) AS p9, round(100.0 * m10 / n, 2) AS p10, round(100.0 * m11 / n, 2) AS p11, round(100.0 * m12 / n, 2) AS p12, round(100.0 * m13 / n, 2) AS p13, round(100.0 * m14 / n, 2) AS p14, round(100.0 * m15 / n, 2) AS p15, round(100.0 * m16 / n, 2) AS p16, round(100.0 * m17 / n, 2) AS p17 FROM s),
r AS (SELECT list_filter([CASE WHEN p0 > 50 THEN 'booking_ref' END, CASE WHEN p1 > 50 THEN 'guest_id' END, CASE WHEN p2 > 50 THEN 'property_code' END, CASE WHEN p3 > 50 THEN 'room_type' END, CASE WHEN p4 > 50 THEN 'channel' END, CASE WHEN p5 > 50 THEN 'booked_at' END, CASE WHEN p6 > 50 THEN 'checkin_date' END, CASE WHEN p7 > 50 THEN 'nights' END, CASE WHEN p8 > 50 THEN 'guests' END, CASE WHEN p9 > 50 THEN 'nightly_rate' END, CASE WHEN p10 > 50 THEN 'discount_pct' END, CASE WHEN p11 > 50 THEN 'total_amount' END, CASE WHEN p12 > 50 THEN 'is_member' END, CASE WHEN p13 > 50 THEN 'currency' END, CASE WHEN p14 > 50 THEN 'guest_email' END, CASE WHEN p15 > 50 THEN 'special_requests' END, CASE WHEN p16 > 50 THEN 'rating' END, CASE WHEN p17 > 50 THEN 'tags' END], lambda x: x IS NOT NULL) AS drop, (m0 + m1 + m2 + m3 + m4 + m5 + m6 + m7 + m8 + m9 + m10 + m11 + m12 + m13 + m14 + m15 + m16 + m17) AS cells, n * 18 AS total, ((m0 > 0)::INT + (m1 > 0)::INT + (m2 > 0)::INT + (m3 > 0)::INT + (m4 > 0)::INT + (m5 > 0)::INT + (m6 > 0)::INT + (m7 > 0)::INT + (m8 > 0)::INT + (m9 > 0)::INT + (m10 > 0)::INT + (m11 > 0)::INT + (m12 > 0)::INT + (m13 > 0)::INT + (m14 > 0)::INT + (m15 > 0)::INT + (m16 > 0)::INT + (m17 > 0)::INT) AS gaps FROM p),
m AS (SELECT CASE WHEN booking_ref IS NULL THEN '1' ELSE '0' END || CASE WHEN guest_id IS NULL THEN '1' ELSE '0' END || CASE WHEN property_code IS NULL THEN '1' ELSE '0' END || CASE WHEN room_type IS NULL THEN '1' ELSE '0' END || CASE WHEN channel IS NULL THEN '1' ELSE '0' END || CASE WHEN booked_at IS NULL THEN '1' ELSE '0' END || CASE WHEN checkin_date IS NULL THEN '1' ELSE '0' END || CASE WHEN (nights IS NULL OR isnan(nights)) THEN '1' ELSE '0' END || CASE WHEN guests IS NULL THEN '1' ELSE '0' END || CASE WHEN (nightly_rate IS NULL OR isnan(nightly_rate)) THEN '1' ELSE '0' END || CASE WHEN (discount_pct IS NULL OR isnan(discount_pct)) THEN '1' ELSE '0' END || CASE WHEN (total_amount IS NULL OR isnan(total_amount)) THEN '1' ELSE '0' END || CASE WHEN is_member IS NULL THEN '1' ELSE '0' END || CASE WHEN currency IS NULL THEN '1' ELSE '0' END || CASE WHEN guest_email IS NULL THEN '1' ELSE '0' END || CASE WHEN special_requests IS NULL THEN '1' ELSE '0' END || CASE WHEN rating IS NULL THEN '1' ELSE '0' END || CASE WHEN tags IS NULL THEN '1' ELSE '0' END AS mask FROM bookings),
c AS (SELECT mask, count(*) AS occ FROM m GROUP BY mask),
top AS (SELECT mask, occ FROM c ORDER BY occ DESC, mask LIMIT 5),
pat AS (SELECT count(*) FILTER (WHERE occ > 1 AND length(replace(mask, '0', '')) >= 2) > 0 AND (SELECT count(*) FROM (SELECT 1 FROM c GROUP BY ALL) ) > 0 AS has FROM top),
gapcols AS (SELECT max(substr(mask, 1, 1))::INT + max(substr(mask, 2, 1))::INT + max(substr(mask, 3, 1))::INT + max(substr(mask, 4, 1))::INT + max(substr(mask, 5, 1))::INT + max(substr(mask, 6, 1))::INT + max(substr(mask, 7, 1))::INT + max(substr(mask, 8, 1))::INT + max(substr(mask, 9, 1))::INT + max(substr(mask, 10, 1))::INT + max(substr(mask, 11, 1))::INT + max(substr(mask, 12, 1))::INT + max(substr(mask, 13, 1))::INT + max(substr(mask, 14, 1))::INT + max(substr(mask, 15, 1))::INT + max(substr(mask, 16, 1))::INT + max(substr(mask, 17, 1))::INT + max(substr(mask, 18, 1))::INT AS g FROM c)
SELECT 'drop_columns' AS rule, drop AS columns FROM r WHERE len(drop) > 0
UNION ALL SELECT 'high_overall', CAST([] AS VARCHAR[]) FROM r WHERE cells > 0.3 * total
UNION ALL SELECT 'patterns', CAST([] AS VARCHAR[]) FROM pat, gapcols WHERE has AND g >= 2
UNION ALL SELECT 'widespread', CAST([] AS VARCHAR[]) FROM r WHERE gaps > 0.7 * 18
