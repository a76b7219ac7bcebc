-- Documents created per tenant and UTC month, with the tenant's running total.
SELECT schema_name, month, created_count,
       CAST(sum(created_count) OVER (PARTITION BY schema_name ORDER BY month) AS BIGINT) AS cumulative_count
FROM (
    SELECT schema_name, CAST(date_trunc('month', timezone('UTC', created)) AS DATE) AS month, count(*) AS created_count
    FROM interventions
    WHERE created IS NOT NULL
    GROUP BY 1, 2
) m
