-- Staff emails (trimmed, lower case, non-empty) shared by several staff ids of one tenant.
SELECT schema_name, email_key, count(DISTINCT id) AS staff, count(DISTINCT partner_id) AS partners
FROM (SELECT schema_name, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, id, partner_id FROM partner_staff) s
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY schema_name, email_key
HAVING count(DISTINCT id) >= 2
