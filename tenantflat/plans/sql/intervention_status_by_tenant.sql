-- Programme documents per tenant, document type and status; nulls form their own group.
SELECT schema_name, document_type, status, count(*) AS documents
FROM interventions
GROUP BY schema_name, document_type, status
