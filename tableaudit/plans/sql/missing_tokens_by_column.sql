-- Missing values of contacts_raw per column, null tokens included.
SELECT 'account_number' AS column_name, count(*) FILTER (WHERE account_number IS NULL) AS null_count, count(*) FILTER (WHERE account_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE account_number IS NULL) + count(*) FILTER (WHERE account_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE account_number IS NULL) + count(*) FILTER (WHERE account_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE account_number IS NULL) + count(*) FILTER (WHERE account_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE account_number IS NULL) + count(*) FILTER (WHERE account_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE account_number IS NULL) + count(*) FILTER (WHERE account_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS null_count, count(*) FILTER (WHERE full_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE full_name IS NULL) + count(*) FILTER (WHERE full_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE full_name IS NULL) + count(*) FILTER (WHERE full_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE full_name IS NULL) + count(*) FILTER (WHERE full_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE full_name IS NULL) + count(*) FILTER (WHERE full_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE full_name IS NULL) + count(*) FILTER (WHERE full_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_count, count(*) FILTER (WHERE email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS null_count, count(*) FILTER (WHERE phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) AS null_count, count(*) FILTER (WHERE signup_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE signup_date IS NULL) + count(*) FILTER (WHERE signup_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE signup_date IS NULL) + count(*) FILTER (WHERE signup_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE signup_date IS NULL) + count(*) FILTER (WHERE signup_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE signup_date IS NULL) + count(*) FILTER (WHERE signup_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE signup_date IS NULL) + count(*) FILTER (WHERE signup_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS null_count, count(*) FILTER (WHERE age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'balance' AS column_name, count(*) FILTER (WHERE balance IS NULL) AS null_count, count(*) FILTER (WHERE balance IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE balance IS NULL) + count(*) FILTER (WHERE balance IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE balance IS NULL) + count(*) FILTER (WHERE balance IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE balance IS NULL) + count(*) FILTER (WHERE balance IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE balance IS NULL) + count(*) FILTER (WHERE balance IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE balance IS NULL) + count(*) FILTER (WHERE balance IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'active' AS column_name, count(*) FILTER (WHERE active IS NULL) AS null_count, count(*) FILTER (WHERE active IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE active IS NULL) + count(*) FILTER (WHERE active IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE active IS NULL) + count(*) FILTER (WHERE active IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE active IS NULL) + count(*) FILTER (WHERE active IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE active IS NULL) + count(*) FILTER (WHERE active IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE active IS NULL) + count(*) FILTER (WHERE active IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'opted_in' AS column_name, count(*) FILTER (WHERE opted_in IS NULL) AS null_count, count(*) FILTER (WHERE opted_in IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE opted_in IS NULL) + count(*) FILTER (WHERE opted_in IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE opted_in IS NULL) + count(*) FILTER (WHERE opted_in IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE opted_in IS NULL) + count(*) FILTER (WHERE opted_in IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE opted_in IS NULL) + count(*) FILTER (WHERE opted_in IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE opted_in IS NULL) + count(*) FILTER (WHERE opted_in IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'postcode' AS column_name, count(*) FILTER (WHERE postcode IS NULL) AS null_count, count(*) FILTER (WHERE postcode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE postcode IS NULL) + count(*) FILTER (WHERE postcode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE postcode IS NULL) + count(*) FILTER (WHERE postcode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE postcode IS NULL) + count(*) FILTER (WHERE postcode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE postcode IS NULL) + count(*) FILTER (WHERE postcode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE postcode IS NULL) + count(*) FILTER (WHERE postcode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS null_count, count(*) FILTER (WHERE segment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE segment IS NULL) + count(*) FILTER (WHERE segment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE segment IS NULL) + count(*) FILTER (WHERE segment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE segment IS NULL) + count(*) FILTER (WHERE segment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE segment IS NULL) + count(*) FILTER (WHERE segment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE segment IS NULL) + count(*) FILTER (WHERE segment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'visits' AS column_name, count(*) FILTER (WHERE visits IS NULL) AS null_count, count(*) FILTER (WHERE visits IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE visits IS NULL) + count(*) FILTER (WHERE visits IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE visits IS NULL) + count(*) FILTER (WHERE visits IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE visits IS NULL) + count(*) FILTER (WHERE visits IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE visits IS NULL) + count(*) FILTER (WHERE visits IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE visits IS NULL) + count(*) FILTER (WHERE visits IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'credit_limit' AS column_name, count(*) FILTER (WHERE credit_limit IS NULL) AS null_count, count(*) FILTER (WHERE credit_limit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE credit_limit IS NULL) + count(*) FILTER (WHERE credit_limit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE credit_limit IS NULL) + count(*) FILTER (WHERE credit_limit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE credit_limit IS NULL) + count(*) FILTER (WHERE credit_limit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE credit_limit IS NULL) + count(*) FILTER (WHERE credit_limit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE credit_limit IS NULL) + count(*) FILTER (WHERE credit_limit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
UNION ALL
SELECT 'notes' AS column_name, count(*) FILTER (WHERE notes IS NULL) AS null_count, count(*) FILTER (WHERE notes IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count, count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE notes IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_count, round((100.0 * (count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE notes IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)), 2) AS missing_percentage, CASE WHEN (100.0 * (count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE notes IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 5 THEN 'Low' WHEN (100.0 * (count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE notes IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) / count(*)) < 20 THEN 'Medium' ELSE 'High' END AS severity FROM contacts_raw HAVING count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE notes IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
