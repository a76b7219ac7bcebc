-- Agreements and documents whose own dates contradict each other, one row per broken rule.
SELECT 'agreement' AS source_table, schema_name, id, 'end_before_start' AS rule
FROM partner_agreements WHERE "end" < "start"
UNION ALL
SELECT 'agreement', schema_name, id, 'modified_before_created'
FROM partner_agreements WHERE modified < created
UNION ALL
SELECT 'intervention', schema_name, id, 'end_before_start'
FROM interventions WHERE "end" < "start"
UNION ALL
SELECT 'intervention', schema_name, id, 'modified_before_created'
FROM interventions WHERE modified < created
UNION ALL
SELECT 'intervention', schema_name, id, 'signed_before_submission'
FROM interventions WHERE signed_by_agency_date < submission_date
UNION ALL
SELECT 'intervention', schema_name, id, 'review_before_submission'
FROM interventions WHERE review_date_prc < submission_date_prc
