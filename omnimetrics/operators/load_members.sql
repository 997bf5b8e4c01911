-- Current members with the registration day as date.
SELECT member_id, city, region, register_date AS date, gender, birth_date, website_name
FROM member_info
WHERE is_member
