-- Pairs of agreements of one partner and type whose closed date ranges share a day.
SELECT a.schema_name, a.partner_id, a.agreement_type, a.id AS first_id, b.id AS second_id,
       CAST(least(a."end", b."end") - greatest(a."start", b."start") + 1 AS INTEGER) AS overlap_days
FROM partner_agreements a
JOIN partner_agreements b
  ON a.schema_name = b.schema_name AND a.partner_id = b.partner_id
 AND a.agreement_type = b.agreement_type AND a.id < b.id
WHERE a."start" IS NOT NULL AND a."end" IS NOT NULL AND a."start" <= a."end"
  AND b."start" IS NOT NULL AND b."end" IS NOT NULL AND b."start" <= b."end"
  AND a."start" <= b."end" AND b."start" <= a."end"
