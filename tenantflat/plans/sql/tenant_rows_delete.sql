-- Partner rows per tenant after removing the tenant 'Mixed Case' from the loaded partner table.
SELECT schema_name, count(*) AS row_count
FROM partner_orgs
WHERE schema_name IN (SELECT table_schema FROM schema_catalog WHERE table_name = 'partner_orgs')
  AND schema_name <> 'Mixed Case'
GROUP BY schema_name
