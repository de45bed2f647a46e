-- Load type a CSV reader would give each column of contacts_raw.
SELECT 'account_number' AS column_name, CASE WHEN count(*) FILTER (WHERE account_number IS NOT NULL AND account_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE account_number IS NOT NULL AND account_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(account_number, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE account_number IS NOT NULL AND account_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(account_number, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE account_number IS NOT NULL AND account_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND account_number NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (account_number IS NOT NULL AND account_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'full_name' AS column_name, CASE WHEN count(*) FILTER (WHERE full_name IS NOT NULL AND full_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE full_name IS NOT NULL AND full_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(full_name, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE full_name IS NOT NULL AND full_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(full_name, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE full_name IS NOT NULL AND full_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND full_name NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (full_name IS NOT NULL AND full_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'email' AS column_name, CASE WHEN count(*) FILTER (WHERE email IS NOT NULL AND email NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE email IS NOT NULL AND email NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(email, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE email IS NOT NULL AND email NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(email, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE email IS NOT NULL AND email NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND email NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (email IS NOT NULL AND email NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'phone' AS column_name, CASE WHEN count(*) FILTER (WHERE phone IS NOT NULL AND phone NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE phone IS NOT NULL AND phone NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(phone, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE phone IS NOT NULL AND phone NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(phone, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE phone IS NOT NULL AND phone NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND phone NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (phone IS NOT NULL AND phone NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'signup_date' AS column_name, CASE WHEN count(*) FILTER (WHERE signup_date IS NOT NULL AND signup_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE signup_date IS NOT NULL AND signup_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(signup_date, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE signup_date IS NOT NULL AND signup_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(signup_date, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE signup_date IS NOT NULL AND signup_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND signup_date NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (signup_date IS NOT NULL AND signup_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'age' AS column_name, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND age NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE age IS NOT NULL AND age NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(age, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE age IS NOT NULL AND age NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(age, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE age IS NOT NULL AND age NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND age NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (age IS NOT NULL AND age NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'balance' AS column_name, CASE WHEN count(*) FILTER (WHERE balance IS NOT NULL AND balance NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE balance IS NOT NULL AND balance NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(balance, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE balance IS NOT NULL AND balance NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(balance, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE balance IS NOT NULL AND balance NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND balance NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (balance IS NOT NULL AND balance NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'active' AS column_name, CASE WHEN count(*) FILTER (WHERE active IS NOT NULL AND active NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE active IS NOT NULL AND active NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(active, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE active IS NOT NULL AND active NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(active, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE active IS NOT NULL AND active NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND active NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (active IS NOT NULL AND active NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'opted_in' AS column_name, CASE WHEN count(*) FILTER (WHERE opted_in IS NOT NULL AND opted_in NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE opted_in IS NOT NULL AND opted_in NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(opted_in, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE opted_in IS NOT NULL AND opted_in NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(opted_in, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE opted_in IS NOT NULL AND opted_in NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND opted_in NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (opted_in IS NOT NULL AND opted_in NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'city' AS column_name, CASE WHEN count(*) FILTER (WHERE city IS NOT NULL AND city NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE city IS NOT NULL AND city NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(city, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE city IS NOT NULL AND city NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(city, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE city IS NOT NULL AND city NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND city NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (city IS NOT NULL AND city NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'postcode' AS column_name, CASE WHEN count(*) FILTER (WHERE postcode IS NOT NULL AND postcode NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE postcode IS NOT NULL AND postcode NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(postcode, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE postcode IS NOT NULL AND postcode NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(postcode, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE postcode IS NOT NULL AND postcode NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND postcode NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (postcode IS NOT NULL AND postcode NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'segment' AS column_name, CASE WHEN count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(segment, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(segment, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND segment NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (segment IS NOT NULL AND segment NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'visits' AS column_name, CASE WHEN count(*) FILTER (WHERE visits IS NOT NULL AND visits NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE visits IS NOT NULL AND visits NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(visits, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE visits IS NOT NULL AND visits NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(visits, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE visits IS NOT NULL AND visits NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND visits NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (visits IS NOT NULL AND visits NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'credit_limit' AS column_name, CASE WHEN count(*) FILTER (WHERE credit_limit IS NOT NULL AND credit_limit NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE credit_limit IS NOT NULL AND credit_limit NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(credit_limit, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE credit_limit IS NOT NULL AND credit_limit NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(credit_limit, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE credit_limit IS NOT NULL AND credit_limit NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND credit_limit NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (credit_limit IS NOT NULL AND credit_limit NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
UNION ALL
SELECT 'notes' AS column_name, CASE WHEN count(*) FILTER (WHERE notes IS NOT NULL AND notes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE notes IS NOT NULL AND notes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(notes, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE notes IS NOT NULL AND notes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT regexp_matches(notes, '^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' WHEN count(*) FILTER (WHERE notes IS NOT NULL AND notes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND notes NOT IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE NOT (notes IS NOT NULL AND notes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_count FROM contacts_raw
