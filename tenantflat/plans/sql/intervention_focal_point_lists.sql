-- One row per document of a tenant with the emails of its focal points as lists (repeats kept).
WITH a AS (
    SELECT l.schema_name, l.intervention_id, list(u.email) AS emails
    FROM intervention_agency_focal_points l LEFT JOIN app_users u ON u.id = l.user_id
    GROUP BY 1, 2
), p AS (
    SELECT l.schema_name, l.intervention_id, list(s.email) AS emails
    FROM intervention_partner_focal_points l
    LEFT JOIN partner_staff s ON s.schema_name = l.schema_name AND s.id = l.partnerstaffmember_id
    GROUP BY 1, 2
)
SELECT i.schema_name, i.id AS intervention_id,
       coalesce(a.emails, []) AS agency_focal_point_emails,
       coalesce(p.emails, []) AS partner_focal_point_emails,
       CAST(len(coalesce(a.emails, [])) AS INTEGER) AS agency_count,
       CAST(len(coalesce(p.emails, [])) AS INTEGER) AS partner_count
FROM interventions i
LEFT JOIN a ON a.schema_name = i.schema_name AND a.intervention_id = i.id
LEFT JOIN p ON p.schema_name = i.schema_name AND p.intervention_id = i.id
WHERE i.schema_name IN (SELECT table_schema FROM schema_catalog WHERE table_name = 'interventions')
