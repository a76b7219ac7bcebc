-- For each partner, its agreement with the latest non-null start (ties: larger agreement id).
SELECT schema_name, partner_id, agreement_id, agreement_number, "start", "end", status
FROM (
    SELECT a.schema_name, a.partner_id, a.id AS agreement_id, a.agreement_number, a."start", a."end", a.status,
           row_number() OVER (PARTITION BY a.schema_name, a.partner_id ORDER BY a."start" DESC, a.id DESC) AS rn
    FROM partner_agreements a
    JOIN partner_orgs p ON p.schema_name = a.schema_name AND p.id = a.partner_id
    WHERE a."start" IS NOT NULL
) t
WHERE rn = 1
