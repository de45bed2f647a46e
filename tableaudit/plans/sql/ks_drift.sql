-- Two-sample Kolmogorov-Smirnov test of each bookings numeric column against the baseline.
WITH t AS (SELECT * FROM (SELECT 'nights' AS column_name, 0 AS side, CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS DOUBLE) AS value FROM bookings_baseline UNION ALL SELECT 'nights', 1, CAST(CASE WHEN isnan(nights) THEN NULL ELSE nights END AS DOUBLE) FROM bookings
UNION ALL
SELECT 'guests' AS column_name, 0 AS side, CAST(guests AS DOUBLE) AS value FROM bookings_baseline UNION ALL SELECT 'guests', 1, CAST(guests AS DOUBLE) FROM bookings
UNION ALL
SELECT 'nightly_rate' AS column_name, 0 AS side, CAST(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END AS DOUBLE) AS value FROM bookings_baseline UNION ALL SELECT 'nightly_rate', 1, CAST(CASE WHEN isnan(nightly_rate) THEN NULL ELSE nightly_rate END AS DOUBLE) FROM bookings
UNION ALL
SELECT 'discount_pct' AS column_name, 0 AS side, CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS DOUBLE) AS value FROM bookings_baseline UNION ALL SELECT 'discount_pct', 1, CAST(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS DOUBLE) FROM bookings
UNION ALL
SELECT 'total_amount' AS column_name, 0 AS side, CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DOUBLE) AS value FROM bookings_baseline UNION ALL SELECT 'total_amount', 1, CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DOUBLE) FROM bookings) WHERE value IS NOT NULL),
ok AS (SELECT column_name FROM t GROUP BY column_name HAVING count(*) FILTER (WHERE side = 0) >= 10 AND count(*) FILTER (WHERE side = 1) >= 10),
v AS (SELECT column_name, value, count(*) FILTER (WHERE side = 0) AS c0, count(*) FILTER (WHERE side = 1) AS c1 FROM t WHERE column_name IN (SELECT column_name FROM ok) GROUP BY ALL),
c AS (SELECT column_name, value, sum(c0) OVER w / sum(c0) OVER p AS f0, sum(c1) OVER w / sum(c1) OVER p AS f1, lead(value) OVER (PARTITION BY column_name ORDER BY value) AS nxt, sum(c0) OVER p AS m0, sum(c1) OVER p AS m1, min(value) FILTER (WHERE c0 > 0) OVER p AS lo, max(value) FILTER (WHERE c0 > 0) OVER p AS hi FROM v WINDOW w AS (PARTITION BY column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), p AS (PARTITION BY column_name)),
g AS (SELECT column_name, max(abs(f0 - f1)) AS d, sum(abs(f0 - f1) * coalesce(nxt - value, 0)) AS w, any_value(m0) AS m0, any_value(m1) AS m1, any_value(hi) - any_value(lo) AS rng FROM c GROUP BY column_name),
k AS (SELECT column_name, d, d * sqrt(m0 * m1 / (m0 + m1)) AS tt FROM g),
p AS (SELECT column_name, d, CASE WHEN tt < 0.2 THEN 1.0 ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * tt * tt)) FROM range(1, 101) r(j)))) END AS p_value FROM k)
SELECT column_name, d AS ks_statistic, p_value, p_value < 0.05 AS distribution_changed FROM p
