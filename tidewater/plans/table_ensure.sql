-- The table after creating it over the existing export: the export's rows, unchanged.
SELECT id, first_name, last_name, gender, address, post_code, email, username, dob,
       registered_date, phone, picture
FROM created_users
