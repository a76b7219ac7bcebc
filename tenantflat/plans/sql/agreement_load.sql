-- Warehouse agreement table: each agreement of each schema that lists partner_agreements,
-- with its partner and partner manager from the same schema and its signer from app_users.
SELECT
    CASE WHEN length(a."schema_name") > 50 AND rtrim(substr(a."schema_name", 51)) = '' THEN substr(a."schema_name", 1, 50) ELSE a."schema_name" END AS "schema_name",
    a.id AS "agreement_id",
    a."created" AS "created",
    a."modified" AS "modified",
    a."partner_id" AS "partner_id",
    CASE WHEN length(p.partner_type) > 50 AND rtrim(substr(p.partner_type, 51)) = '' THEN substr(p.partner_type, 1, 50) ELSE p.partner_type END AS "partner_partner_type",
    CASE WHEN length(p.name) > 255 AND rtrim(substr(p.name, 256)) = '' THEN substr(p.name, 1, 255) ELSE p.name END AS "partner_name",
    a."country_programme_id" AS "country_programme_id",
    CASE WHEN length(a."agreement_type") > 10 AND rtrim(substr(a."agreement_type", 11)) = '' THEN substr(a."agreement_type", 1, 10) ELSE a."agreement_type" END AS "agreement_type",
    CASE WHEN length(a."agreement_number") > 45 AND rtrim(substr(a."agreement_number", 46)) = '' THEN substr(a."agreement_number", 1, 45) ELSE a."agreement_number" END AS "agreement_number",
    CASE WHEN length(a."attached_agreement") > 255 AND rtrim(substr(a."attached_agreement", 256)) = '' THEN substr(a."attached_agreement", 1, 255) ELSE a."attached_agreement" END AS "attached_agreement",
    a."start" AS "start",
    a."end" AS "end",
    a."signed_by_id" AS "signed_by_id",
    a."signed_by_agency_date" AS "signed_by_agency_date",
    CASE WHEN length(u.first_name) > 30 AND rtrim(substr(u.first_name, 31)) = '' THEN substr(u.first_name, 1, 30) ELSE u.first_name END AS "signed_by_first_name",
    CASE WHEN length(u.last_name) > 30 AND rtrim(substr(u.last_name, 31)) = '' THEN substr(u.last_name, 1, 30) ELSE u.last_name END AS "signed_by_last_name",
    CASE WHEN length(u.email) > 254 AND rtrim(substr(u.email, 255)) = '' THEN substr(u.email, 1, 254) ELSE u.email END AS "signed_by_email",
    a."signed_by_partner_date" AS "signed_by_partner_date",
    a."partner_manager_id" AS "partner_manager_id",
    CASE WHEN length(s.title) > 64 AND rtrim(substr(s.title, 65)) = '' THEN substr(s.title, 1, 64) ELSE s.title END AS "partner_manager_title",
    CASE WHEN length(s.first_name) > 64 AND rtrim(substr(s.first_name, 65)) = '' THEN substr(s.first_name, 1, 64) ELSE s.first_name END AS "partner_manager_first_name",
    CASE WHEN length(s.last_name) > 64 AND rtrim(substr(s.last_name, 65)) = '' THEN substr(s.last_name, 1, 64) ELSE s.last_name END AS "partner_manager_last_name",
    CASE WHEN length(s.email) > 128 AND rtrim(substr(s.email, 129)) = '' THEN substr(s.email, 1, 128) ELSE s.email END AS "partner_manager_email",
    CASE WHEN length(s.phone) > 64 AND rtrim(substr(s.phone, 65)) = '' THEN substr(s.phone, 1, 64) ELSE s.phone END AS "partner_manager_phone",
    CASE WHEN length(a."status") > 32 AND rtrim(substr(a."status", 33)) = '' THEN substr(a."status", 1, 32) ELSE a."status" END AS "status"
FROM partner_agreements AS a
LEFT JOIN partner_orgs AS p ON p.schema_name = a.schema_name AND p.id = a.partner_id
LEFT JOIN app_users AS u ON u.id = a.signed_by_id
LEFT JOIN partner_staff AS s ON s.schema_name = a.schema_name AND s.id = a.partner_manager_id
WHERE a.schema_name IN (SELECT table_schema FROM schema_catalog WHERE table_name = 'partner_agreements')
