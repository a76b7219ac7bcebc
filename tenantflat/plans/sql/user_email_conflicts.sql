-- Mailboxes (trimmed, lower case, non-empty) held by two or more user accounts.
SELECT email_key, count(DISTINCT id) AS accounts, min(id) AS min_id, max(id) AS max_id
FROM (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, id FROM app_users) u
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key
HAVING count(DISTINCT id) >= 2
