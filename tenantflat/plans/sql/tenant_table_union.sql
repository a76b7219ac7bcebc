-- Partner staff of every schema that lists partner_staff, unchanged.
SELECT schema_name, id, partner_id, title, first_name, last_name, email, phone, active
FROM partner_staff
WHERE schema_name IN (SELECT table_schema FROM schema_catalog WHERE table_name = 'partner_staff')
