-- Per shared user: agreements and documents signed, focal-point links, tenants involved.
WITH roles AS (
    SELECT signed_by_id AS user_id, schema_name, 1 AS a, 0 AS d, 0 AS f FROM partner_agreements WHERE signed_by_id IS NOT NULL
    UNION ALL SELECT agency_signatory_id, schema_name, 0, 1, 0 FROM interventions WHERE agency_signatory_id IS NOT NULL
    UNION ALL SELECT user_id, schema_name, 0, 0, 1 FROM intervention_agency_focal_points
)
SELECT u.id AS user_id, u.email,
       CAST(coalesce(sum(r.a), 0) AS BIGINT) AS agreements_signed,
       CAST(coalesce(sum(r.d), 0) AS BIGINT) AS documents_signed,
       CAST(coalesce(sum(r.f), 0) AS BIGINT) AS focal_point_links,
       count(DISTINCT r.schema_name) AS tenant_count
FROM app_users u LEFT JOIN roles r ON r.user_id = u.id
GROUP BY u.id, u.email
