-- Columns of contacts_raw with exactly two values spelling a yes/no flag.
SELECT 'account_number' AS column_name, [min(account_number), max(account_number)] AS values FROM contacts_raw HAVING count(DISTINCT account_number) = 2 AND [lower(min(account_number)), lower(max(account_number))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'full_name' AS column_name, [min(full_name), max(full_name)] AS values FROM contacts_raw HAVING count(DISTINCT full_name) = 2 AND [lower(min(full_name)), lower(max(full_name))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'email' AS column_name, [min(email), max(email)] AS values FROM contacts_raw HAVING count(DISTINCT email) = 2 AND [lower(min(email)), lower(max(email))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'phone' AS column_name, [min(phone), max(phone)] AS values FROM contacts_raw HAVING count(DISTINCT phone) = 2 AND [lower(min(phone)), lower(max(phone))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'signup_date' AS column_name, [min(signup_date), max(signup_date)] AS values FROM contacts_raw HAVING count(DISTINCT signup_date) = 2 AND [lower(min(signup_date)), lower(max(signup_date))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'age' AS column_name, [min(age), max(age)] AS values FROM contacts_raw HAVING count(DISTINCT age) = 2 AND [lower(min(age)), lower(max(age))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'balance' AS column_name, [min(balance), max(balance)] AS values FROM contacts_raw HAVING count(DISTINCT balance) = 2 AND [lower(min(balance)), lower(max(balance))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'active' AS column_name, [min(active), max(active)] AS values FROM contacts_raw HAVING count(DISTINCT active) = 2 AND [lower(min(active)), lower(max(active))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'opted_in' AS column_name, [min(opted_in), max(opted_in)] AS values FROM contacts_raw HAVING count(DISTINCT opted_in) = 2 AND [lower(min(opted_in)), lower(max(opted_in))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'city' AS column_name, [min(city), max(city)] AS values FROM contacts_raw HAVING count(DISTINCT city) = 2 AND [lower(min(city)), lower(max(city))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'postcode' AS column_name, [min(postcode), max(postcode)] AS values FROM contacts_raw HAVING count(DISTINCT postcode) = 2 AND [lower(min(postcode)), lower(max(postcode))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'segment' AS column_name, [min(segment), max(segment)] AS values FROM contacts_raw HAVING count(DISTINCT segment) = 2 AND [lower(min(segment)), lower(max(segment))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'visits' AS column_name, [min(visits), max(visits)] AS values FROM contacts_raw HAVING count(DISTINCT visits) = 2 AND [lower(min(visits)), lower(max(visits))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'credit_limit' AS column_name, [min(credit_limit), max(credit_limit)] AS values FROM contacts_raw HAVING count(DISTINCT credit_limit) = 2 AND [lower(min(credit_limit)), lower(max(credit_limit))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
UNION ALL
SELECT 'notes' AS column_name, [min(notes), max(notes)] AS values FROM contacts_raw HAVING count(DISTINCT notes) = 2 AND [lower(min(notes)), lower(max(notes))] IN (['yes','no'],['no','yes'],['true','false'],['false','true'],['y','n'],['n','y'],['1','0'],['0','1'],['t','f'],['f','t'])
