-- Documents per tenant and UTC day of creation.
SELECT schema_name, CAST(timezone('UTC', created) AS DATE) AS day, count(*) AS documents
FROM interventions
WHERE created IS NOT NULL
GROUP BY 1, 2
