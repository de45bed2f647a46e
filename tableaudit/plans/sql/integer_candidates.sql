-- Double columns of bookings whose values are all whole.
SELECT 'nights' AS column_name, count(*) FILTER (WHERE (nights IS NULL OR isnan(nights))) > 0 AS has_nulls FROM bookings HAVING count(CASE WHEN isnan(nights) THEN NULL ELSE nights END) > 0 AND count(*) FILTER (WHERE CASE WHEN isnan(nights) THEN NULL ELSE nights END IS NOT NULL AND CASE WHEN isnan(nights) THEN NULL ELSE nights END <> floor(CASE WHEN isnan(nights) THEN NULL ELSE nights END)) = 0
UNION ALL
SELECT 'nightly_rate' AS column_name, count(*) FILTER (WHERE (nightly_rate IS NULL OR isnan(nightly_rate))) > 0 AS has_nulls FROM bookings HAVING count(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END) > 0 AND count(*) FILTER (WHERE CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END IS NOT NULL AND CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END <> floor(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END)) = 0
UNION ALL
SELECT 'discount_pct' AS column_name, count(*) FILTER (WHERE (discount_pct IS NULL OR isnan(discount_pct))) > 0 AS has_nulls FROM bookings HAVING count(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END) > 0 AND count(*) FILTER (WHERE CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END IS NOT NULL AND CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END <> floor(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END)) = 0
UNION ALL
SELECT 'total_amount' AS column_name, count(*) FILTER (WHERE (total_amount IS NULL OR isnan(total_amount))) > 0 AS has_nulls FROM bookings HAVING count(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) > 0 AND count(*) FILTER (WHERE CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END IS NOT NULL AND CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END <> floor(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END)) = 0
