-- Ten partners per tenant with the largest current-year cash (ties: smaller id).
SELECT schema_name, partner_id, name, total_ct_cy, cash_rank
FROM (
    SELECT schema_name, id AS partner_id, name, total_ct_cy,
           CAST(row_number() OVER (PARTITION BY schema_name ORDER BY total_ct_cy DESC, id) AS INTEGER) AS cash_rank
    FROM partner_orgs
    WHERE total_ct_cy IS NOT NULL
) ranked
WHERE cash_rank <= 10
