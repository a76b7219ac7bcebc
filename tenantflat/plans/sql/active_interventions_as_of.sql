-- Documents running on 2024-06-30 per tenant (signed, active or suspended; start <= day <= end).
SELECT schema_name, count(*) AS running,
       count(partner_authorized_officer_signatory_id) AS with_signatory,
       CAST(sum(CASE WHEN contingency_pd THEN 1 ELSE 0 END) AS BIGINT) AS contingency
FROM interventions
WHERE "start" <= DATE '2024-06-30' AND "end" >= DATE '2024-06-30'
  AND status IN ('signed', 'active', 'suspended')
GROUP BY schema_name
