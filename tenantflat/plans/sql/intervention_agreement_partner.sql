-- Each document of a tenant with its agreement and that agreement's partner, within the tenant.
SELECT i.schema_name, i.id AS intervention_id, i.agreement_id, a.agreement_number,
       a.status AS agreement_status, a.partner_id, p.name AS partner_name, p.vendor_number
FROM interventions i
LEFT JOIN partner_agreements a ON a.schema_name = i.schema_name AND a.id = i.agreement_id
LEFT JOIN partner_orgs p ON p.schema_name = a.schema_name AND p.id = a.partner_id
WHERE i.schema_name IN (SELECT table_schema FROM schema_catalog WHERE table_name = 'interventions')
