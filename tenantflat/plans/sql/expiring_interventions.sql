-- Active documents ending within 90 days after 2026-06-30, with the partner of their agreement.
SELECT i.schema_name, i.id AS intervention_id, i.number, i."end",
       CAST(i."end" - DATE '2026-06-30' AS INTEGER) AS days_left,
       p.name AS partner_name
FROM interventions i
LEFT JOIN partner_agreements a ON a.schema_name = i.schema_name AND a.id = i.agreement_id
LEFT JOIN partner_orgs p ON p.schema_name = a.schema_name AND p.id = a.partner_id
WHERE i.status = 'active' AND i."end" >= DATE '2026-06-30' AND i."end" <= DATE '2026-06-30' + INTERVAL 90 DAY
