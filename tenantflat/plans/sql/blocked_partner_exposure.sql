SELECT p.schema_name, p.id AS partner_id, p.name, p.vendor_number,
  (SELECT count(DISTINCT b.schema_name) FROM partner_orgs b
   WHERE b.vendor_number = p.vendor_number AND b.blocked AND b.schema_name <> p.schema_name) AS blocked_tenants,
  (SELECT count(*) FROM interventions i JOIN partner_agreements a
   ON a.schema_name = i.schema_name AND a.id = i.agreement_id
   WHERE i.status = 'active' AND a.schema_name = p.schema_name AND a.partner_id = p.id) AS active_documents,
  p.total_ct_cy
FROM partner_orgs p
WHERE p.blocked IS NOT TRUE AND trim(p.vendor_number) <> '' AND blocked_tenants > 0 AND active_documents > 0
