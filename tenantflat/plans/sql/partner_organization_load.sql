-- Warehouse partner table: every partner of each schema that lists partner_orgs,
-- text cut to width where the excess is spaces, null JSON stored as 'null'.
SELECT
    CASE WHEN length(p."schema_name") > 50 AND rtrim(substr(p."schema_name", 51)) = '' THEN substr(p."schema_name", 1, 50) ELSE p."schema_name" END AS "schema_name",
    p.id AS "partner_organization_id",
    CASE WHEN length(p."partner_type") > 50 AND rtrim(substr(p."partner_type", 51)) = '' THEN substr(p."partner_type", 1, 50) ELSE p."partner_type" END AS "partner_type",
    CASE WHEN length(p."name") > 255 AND rtrim(substr(p."name", 256)) = '' THEN substr(p."name", 1, 255) ELSE p."name" END AS "name",
    CASE WHEN length(p."short_name") > 50 AND rtrim(substr(p."short_name", 51)) = '' THEN substr(p."short_name", 1, 50) ELSE p."short_name" END AS "short_name",
    CASE WHEN length(p."description") > 255 AND rtrim(substr(p."description", 256)) = '' THEN substr(p."description", 1, 255) ELSE p."description" END AS "description",
    CASE WHEN length(p."shared_with") > 255 AND rtrim(substr(p."shared_with", 256)) = '' THEN substr(p."shared_with", 1, 255) ELSE p."shared_with" END AS "shared_with",
    CASE WHEN length(p."shared_partner") > 50 AND rtrim(substr(p."shared_partner", 51)) = '' THEN substr(p."shared_partner", 1, 50) ELSE p."shared_partner" END AS "shared_partner",
    CASE WHEN length(p."street_address") > 500 AND rtrim(substr(p."street_address", 501)) = '' THEN substr(p."street_address", 1, 500) ELSE p."street_address" END AS "street_address",
    CASE WHEN length(p."city") > 32 AND rtrim(substr(p."city", 33)) = '' THEN substr(p."city", 1, 32) ELSE p."city" END AS "city",
    CASE WHEN length(p."postal_code") > 32 AND rtrim(substr(p."postal_code", 33)) = '' THEN substr(p."postal_code", 1, 32) ELSE p."postal_code" END AS "postal_code",
    CASE WHEN length(p."country") > 32 AND rtrim(substr(p."country", 33)) = '' THEN substr(p."country", 1, 32) ELSE p."country" END AS "country",
    CASE WHEN length(p."address") > 255 AND rtrim(substr(p."address", 256)) = '' THEN substr(p."address", 1, 255) ELSE p."address" END AS "address",
    CASE WHEN length(p."email") > 255 AND rtrim(substr(p."email", 256)) = '' THEN substr(p."email", 1, 255) ELSE p."email" END AS "email",
    CASE WHEN length(p."phone_number") > 32 AND rtrim(substr(p."phone_number", 33)) = '' THEN substr(p."phone_number", 1, 32) ELSE p."phone_number" END AS "phone_number",
    CASE WHEN length(p."vendor_number") > 30 AND rtrim(substr(p."vendor_number", 31)) = '' THEN substr(p."vendor_number", 1, 30) ELSE p."vendor_number" END AS "vendor_number",
    p."alternate_id" AS "alternate_id",
    CASE WHEN length(p."alternate_name") > 255 AND rtrim(substr(p."alternate_name", 256)) = '' THEN substr(p."alternate_name", 1, 255) ELSE p."alternate_name" END AS "alternate_name",
    CASE WHEN length(p."rating") > 50 AND rtrim(substr(p."rating", 51)) = '' THEN substr(p."rating", 1, 50) ELSE p."rating" END AS "rating",
    CASE WHEN length(p."type_of_assessment") > 50 AND rtrim(substr(p."type_of_assessment", 51)) = '' THEN substr(p."type_of_assessment", 1, 50) ELSE p."type_of_assessment" END AS "type_of_assessment",
    p."last_assessment_date" AS "last_assessment_date",
    p."core_values_assessment_date" AS "core_values_assessment_date",
    CASE WHEN length(p."core_values_assessment") > 1024 AND rtrim(substr(p."core_values_assessment", 1025)) = '' THEN substr(p."core_values_assessment", 1, 1024) ELSE p."core_values_assessment" END AS "core_values_assessment",
    CASE WHEN length(p."cso_type") > 50 AND rtrim(substr(p."cso_type", 51)) = '' THEN substr(p."cso_type", 1, 50) ELSE p."cso_type" END AS "cso_type",
    p."vision_synced" AS "vision_synced",
    p."blocked" AS "blocked",
    p."hidden" AS "hidden",
    p."deleted_flag" AS "deleted_flag",
    p."total_ct_cp" AS "total_ct_cp",
    p."total_ct_cy" AS "total_ct_cy",
    CASE WHEN length(coalesce(p.hact_values, 'null')) > 500 AND rtrim(substr(coalesce(p.hact_values, 'null'), 501)) = '' THEN substr(coalesce(p.hact_values, 'null'), 1, 500) ELSE coalesce(p.hact_values, 'null') END AS "hact_values"
FROM partner_orgs AS p
WHERE p.schema_name IN (SELECT table_schema FROM schema_catalog WHERE table_name = 'partner_orgs')
