-- Agency users ranked by distinct active documents they follow (ties share a rank).
WITH per_user AS (
    SELECT l.user_id, count(DISTINCT (l.schema_name, l.intervention_id)) AS documents,
           count(DISTINCT l.schema_name) AS tenants
    FROM intervention_agency_focal_points l
    JOIN interventions i ON i.schema_name = l.schema_name AND i.id = l.intervention_id AND i.status = 'active'
    WHERE l.user_id IN (SELECT id FROM app_users)
    GROUP BY l.user_id
)
SELECT user_id, documents, tenants, CAST(rank() OVER (ORDER BY documents DESC) AS BIGINT) AS workload_rank
FROM per_user
