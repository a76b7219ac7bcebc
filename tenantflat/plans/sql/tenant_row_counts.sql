-- Rows per tenant schema of each tenant table the catalog lists for it (zero for empty tables).
WITH counts AS (
    SELECT schema_name, 'partner_orgs' AS table_name, count(*) AS n FROM partner_orgs GROUP BY 1
    UNION ALL SELECT schema_name, 'partner_staff', count(*) FROM partner_staff GROUP BY 1
    UNION ALL SELECT schema_name, 'partner_agreements', count(*) FROM partner_agreements GROUP BY 1
    UNION ALL SELECT schema_name, 'interventions', count(*) FROM interventions GROUP BY 1
    UNION ALL SELECT schema_name, 'intervention_agency_focal_points', count(*) FROM intervention_agency_focal_points GROUP BY 1
    UNION ALL SELECT schema_name, 'intervention_partner_focal_points', count(*) FROM intervention_partner_focal_points GROUP BY 1
), listed AS (
    SELECT DISTINCT table_schema AS schema_name, table_name FROM schema_catalog
    WHERE table_name IN ('partner_orgs', 'partner_staff', 'partner_agreements', 'interventions',
                         'intervention_agency_focal_points', 'intervention_partner_focal_points')
)
SELECT l.schema_name, l.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM listed l LEFT JOIN counts c ON c.schema_name = l.schema_name AND c.table_name = l.table_name
