-- Summary statistics of every numeric column of bookings.
SELECT 'guest_id' AS column_name, min(CAST(guest_id AS DOUBLE)) AS min, max(CAST(guest_id AS DOUBLE)) AS max, avg(CAST(guest_id AS DOUBLE)) AS mean, quantile_cont(CAST(guest_id AS DOUBLE), 0.5) AS median, stddev_samp(CAST(guest_id AS DOUBLE)) AS std, count(*) FILTER (WHERE CAST(guest_id AS DOUBLE) = 0) AS zeros, count(*) FILTER (WHERE CAST(guest_id AS DOUBLE) < 0) AS negatives FROM bookings
UNION ALL
SELECT 'nights' AS column_name, min(CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS DOUBLE)) AS min, max(CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS DOUBLE)) AS max, avg(CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS DOUBLE)) AS mean, quantile_cont(CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS DOUBLE), 0.5) AS median, stddev_samp(CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS DOUBLE)) AS std, count(*) FILTER (WHERE CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS DOUBLE) = 0) AS zeros, count(*) FILTER (WHERE CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS DOUBLE) < 0) AS negatives FROM bookings
UNION ALL
SELECT 'guests' AS column_name, min(CAST(guests AS DOUBLE)) AS min, max(CAST(guests AS DOUBLE)) AS max, avg(CAST(guests AS DOUBLE)) AS mean, quantile_cont(CAST(guests AS DOUBLE), 0.5) AS median, stddev_samp(CAST(guests AS DOUBLE)) AS std, count(*) FILTER (WHERE CAST(guests AS DOUBLE) = 0) AS zeros, count(*) FILTER (WHERE CAST(guests AS DOUBLE) < 0) AS negatives FROM bookings
UNION ALL
SELECT 'nightly_rate' AS column_name, min(CAST(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END AS DOUBLE)) AS min, max(CAST(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END AS DOUBLE)) AS max, avg(CAST(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END AS DOUBLE)) AS mean, quantile_cont(CAST(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END AS DOUBLE), 0.5) AS median, stddev_samp(CAST(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END AS DOUBLE)) AS std, count(*) FILTER (WHERE CAST(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END AS DOUBLE) = 0) AS zeros, count(*) FILTER (WHERE CAST(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END AS DOUBLE) < 0) AS negatives FROM bookings
UNION ALL
SELECT 'discount_pct' AS column_name, min(CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS DOUBLE)) AS min, max(CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS DOUBLE)) AS max, avg(CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS DOUBLE)) AS mean, quantile_cont(CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS DOUBLE), 0.5) AS median, stddev_samp(CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS DOUBLE)) AS std, count(*) FILTER (WHERE CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS DOUBLE) = 0) AS zeros, count(*) FILTER (WHERE CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS DOUBLE) < 0) AS negatives FROM bookings
UNION ALL
SELECT 'total_amount' AS column_name, min(CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DOUBLE)) AS min, max(CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DOUBLE)) AS max, avg(CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DOUBLE)) AS mean, quantile_cont(CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DOUBLE), 0.5) AS median, stddev_samp(CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DOUBLE)) AS std, count(*) FILTER (WHERE CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DOUBLE) = 0) AS zeros, count(*) FILTER (WHERE CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DOUBLE) < 0) AS negatives FROM bookings
