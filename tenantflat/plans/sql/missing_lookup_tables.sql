-- Schemas holding a driving table but lacking a table its load joins; app_users is missing only
-- when no schema lists it.
WITH needs(driving_table, missing_table, shared) AS (
    VALUES ('partner_agreements', 'partner_orgs', false), ('partner_agreements', 'partner_staff', false),
           ('interventions', 'partner_staff', false), ('interventions', 'intervention_agency_focal_points', false),
           ('interventions', 'intervention_partner_focal_points', false),
           ('partner_agreements', 'app_users', true), ('interventions', 'app_users', true)
), holders AS (
    SELECT DISTINCT c.table_schema AS schema_name, n.driving_table, n.missing_table, n.shared
    FROM schema_catalog c JOIN needs n ON c.table_name = n.driving_table
)
SELECT driving_table, schema_name, missing_table FROM holders h
WHERE (NOT shared AND NOT EXISTS (SELECT 1 FROM schema_catalog c WHERE c.table_schema = h.schema_name AND c.table_name = h.missing_table))
   OR (shared AND NOT EXISTS (SELECT 1 FROM schema_catalog c WHERE c.table_name = h.missing_table))
