-- Agreement numbers (exact text) used by two or more agreements of one tenant.
SELECT schema_name, agreement_number, count(DISTINCT id) AS agreements, list(DISTINCT id ORDER BY id) AS ids
FROM partner_agreements
WHERE agreement_number IS NOT NULL
GROUP BY schema_name, agreement_number
HAVING count(DISTINCT id) >= 2
