-- Per document of a tenant: agency links m, partner links n, and max(1,m) * max(1,n) warehouse rows.
SELECT i.schema_name, i.id AS intervention_id,
       CAST(coalesce(a.m, 0) AS BIGINT) AS m, CAST(coalesce(p.n, 0) AS BIGINT) AS n,
       CAST(greatest(coalesce(a.m, 0), 1) * greatest(coalesce(p.n, 0), 1) AS BIGINT) AS output_rows
FROM interventions i
LEFT JOIN (SELECT schema_name, intervention_id, count(*) AS m FROM intervention_agency_focal_points GROUP BY 1, 2) a
       ON a.schema_name = i.schema_name AND a.intervention_id = i.id
LEFT JOIN (SELECT schema_name, intervention_id, count(*) AS n FROM intervention_partner_focal_points GROUP BY 1, 2) p
       ON p.schema_name = i.schema_name AND p.intervention_id = i.id
WHERE i.schema_name IN (SELECT table_schema FROM schema_catalog WHERE table_name = 'interventions')
