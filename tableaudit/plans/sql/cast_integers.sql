-- Whole-number double columns of bookings stored as bigint.
SELECT row_pos, CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS BIGINT) AS nights, CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS BIGINT) AS discount_pct FROM bookings
