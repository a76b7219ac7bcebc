-- Agreements and documents per tenant and country programme (null is its own group).
SELECT schema_name, country_programme_id,
       CAST(sum(a) AS BIGINT) AS agreements, CAST(sum(i) AS BIGINT) AS interventions,
       CAST(sum(c) AS BIGINT) AS contingency
FROM (
    SELECT schema_name, country_programme_id, 1 AS a, 0 AS i, 0 AS c FROM partner_agreements
    UNION ALL
    SELECT schema_name, country_programme_id, 0, 1, CASE WHEN contingency_pd THEN 1 ELSE 0 END FROM interventions
) u
GROUP BY schema_name, country_programme_id
