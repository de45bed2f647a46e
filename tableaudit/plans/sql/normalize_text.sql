-- Text columns of contacts_raw trimmed with inner white space collapsed.
SELECT row_pos, regexp_replace(regexp_replace(account_number, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS account_number, regexp_replace(regexp_replace(full_name, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS full_name, regexp_replace(regexp_replace(email, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS email, regexp_replace(regexp_replace(phone, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS phone, regexp_replace(regexp_replace(signup_date, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS signup_date, regexp_replace(regexp_replace(age, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS age, regexp_replace(regexp_replace(balance, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS balance, regexp_replace(regexp_replace(active, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS active, regexp_replace(regexp_replace(opted_in, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS opted_in, regexp_replace(regexp_replace(city, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS city, regexp_replace(regexp_replace(postcode, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS postcode, regexp_replace(regexp_replace(segment, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS segment, regexp_replace(regexp_replace(visits, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS visits, regexp_replace(regexp_replace(credit_limit, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS credit_limit, regexp_replace(regexp_replace(notes, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS notes FROM contacts_raw
