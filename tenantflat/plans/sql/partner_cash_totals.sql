-- Exact cash-transfer totals per tenant and partner type (null type is its own group).
SELECT schema_name, partner_type, count(*) AS partners,
       CAST(sum(total_ct_cp) AS DECIMAL(22, 2)) AS total_cp,
       CAST(sum(total_ct_cy) AS DECIMAL(22, 2)) AS total_cy
FROM partner_orgs
GROUP BY schema_name, partner_type
