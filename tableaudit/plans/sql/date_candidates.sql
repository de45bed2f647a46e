-- Text columns of bookings whose first 100 values are dates, with the format.
WITH l AS (SELECT 'booking_ref' AS column_name, row_pos, booking_ref AS v FROM bookings WHERE booking_ref IS NOT NULL
UNION ALL
SELECT 'property_code' AS column_name, row_pos, property_code AS v FROM bookings WHERE property_code IS NOT NULL
UNION ALL
SELECT 'room_type' AS column_name, row_pos, room_type AS v FROM bookings WHERE room_type IS NOT NULL
UNION ALL
SELECT 'channel' AS column_name, row_pos, channel AS v FROM bookings WHERE channel IS NOT NULL
UNION ALL
SELECT 'checkin_date' AS column_name, row_pos, checkin_date AS v FROM bookings WHERE checkin_date IS NOT NULL
UNION ALL
SELECT 'is_member' AS column_name, row_pos, is_member AS v FROM bookings WHERE is_member IS NOT NULL
UNION ALL
SELECT 'currency' AS column_name, row_pos, currency AS v FROM bookings WHERE currency IS NOT NULL
UNION ALL
SELECT 'guest_email' AS column_name, row_pos, guest_email AS v FROM bookings WHERE guest_email IS NOT NULL
UNION ALL
SELECT 'special_requests' AS column_name, row_pos, special_requests AS v FROM bookings WHERE special_requests IS NOT NULL
UNION ALL
SELECT 'rating' AS column_name, row_pos, rating AS v FROM bookings WHERE rating IS NOT NULL),
h AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY row_pos) <= 100),
a AS (SELECT column_name, CAST(count(*) AS INTEGER) AS sample_size, CAST(sum(regexp_matches(v, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}')::INT + regexp_matches(v, '\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}')::INT + regexp_matches(v, '\p{Nd}{2}-\p{Nd}{2}-\p{Nd}{4}')::INT + regexp_matches(v, '\p{Nd}{4}/\p{Nd}{2}/\p{Nd}{2}')::INT) AS INTEGER) AS date_like_count, bool_and((regexp_matches(v, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') AND (CASE WHEN length(v) > 10 THEN try_strptime(v, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(v, '%Y-%m-%d') END) IS NOT NULL)) AS f0, bool_and((regexp_matches(v, '^[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') AND (CASE WHEN length(v) > 10 THEN try_strptime(v, '%m/%d/%Y %H:%M:%S') ELSE try_strptime(v, '%m/%d/%Y') END) IS NOT NULL)) AS f1, bool_and((regexp_matches(v, '^[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') AND (CASE WHEN length(v) > 10 THEN try_strptime(v, '%d/%m/%Y %H:%M:%S') ELSE try_strptime(v, '%d/%m/%Y') END) IS NOT NULL)) AS f2, bool_and((regexp_matches(v, '^[0-9]{2}-[0-9]{2}-[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') AND (CASE WHEN length(v) > 10 THEN try_strptime(v, '%m-%d-%Y %H:%M:%S') ELSE try_strptime(v, '%m-%d-%Y') END) IS NOT NULL)) AS f3, bool_and((regexp_matches(v, '^[0-9]{2}-[0-9]{2}-[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') AND (CASE WHEN length(v) > 10 THEN try_strptime(v, '%d-%m-%Y %H:%M:%S') ELSE try_strptime(v, '%d-%m-%Y') END) IS NOT NULL)) AS f4, bool_and((regexp_matches(v, '^[0-9]{4}/[0-9]{2}/[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') AND (CASE WHEN length(v) > 10 THEN try_strptime(v, '%Y/%m/%d %H:%M:%S') ELSE try_strptime(v, '%Y/%m/%d') END) IS NOT NULL)) AS f5 FROM h GROUP BY column_name)
SELECT column_name, sample_size, date_like_count, CASE WHEN f0 THEN 'yyyy-MM-dd' WHEN f1 THEN 'MM/dd/yyyy' WHEN f2 THEN 'dd/MM/yyyy' WHEN f3 THEN 'MM-dd-yyyy' WHEN f4 THEN 'dd-MM-yyyy' WHEN f5 THEN 'yyyy/MM/dd' END AS format FROM a WHERE date_like_count > 0.5 * sample_size AND (CASE WHEN f0 THEN 'yyyy-MM-dd' WHEN f1 THEN 'MM/dd/yyyy' WHEN f2 THEN 'dd/MM/yyyy' WHEN f3 THEN 'MM-dd-yyyy' WHEN f4 THEN 'dd-MM-yyyy' WHEN f5 THEN 'yyyy/MM/dd' END) IS NOT NULL
