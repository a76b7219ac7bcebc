-- Documents that start before or end after the agreement they belong to.
SELECT i.schema_name, i.id AS intervention_id, i.agreement_id,
       CAST(greatest(0, a."start" - i."start") AS INTEGER) AS days_before,
       CAST(greatest(0, i."end" - a."end") AS INTEGER) AS days_after
FROM interventions i
JOIN partner_agreements a ON a.schema_name = i.schema_name AND a.id = i.agreement_id
WHERE i."start" IS NOT NULL AND i."end" IS NOT NULL AND a."start" IS NOT NULL AND a."end" IS NOT NULL
  AND (i."start" < a."start" OR i."end" > a."end")
