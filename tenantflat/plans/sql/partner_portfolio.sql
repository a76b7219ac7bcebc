-- Each partner with its agreements and the programme documents under them, within the tenant.
SELECT p.schema_name, p.id AS partner_id, p.name,
       count(a.id) AS agreement_count,
       CAST(coalesce(sum(d.docs), 0) AS BIGINT) AS intervention_count,
       min(a."start") AS first_start, max(a."end") AS last_end
FROM partner_orgs p
LEFT JOIN partner_agreements a ON a.schema_name = p.schema_name AND a.partner_id = p.id
LEFT JOIN (SELECT schema_name, agreement_id, count(*) AS docs FROM interventions GROUP BY 1, 2) d
       ON d.schema_name = a.schema_name AND d.agreement_id = a.id
GROUP BY p.schema_name, p.id, p.name
