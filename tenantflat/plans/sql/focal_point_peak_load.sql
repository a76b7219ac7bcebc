WITH followed AS (
  SELECT DISTINCT l.user_id, i.schema_name, i.id, i.start, i."end"
  FROM intervention_agency_focal_points l
  JOIN interventions i ON i.schema_name = l.schema_name AND i.id = l.intervention_id
  JOIN app_users u ON u.id = l.user_id
  WHERE i.start <= i."end"),
loads AS (
  SELECT user_id, day, count(*) AS documents
  FROM (SELECT user_id, unnest(generate_series(start, "end", INTERVAL 1 DAY))::DATE AS day FROM followed)
  GROUP BY user_id, day),
peaks AS (SELECT user_id, max(documents) AS documents FROM loads GROUP BY user_id)
SELECT user_id, documents AS peak_documents, min(day) AS first_peak_day, count(*) AS peak_days
FROM loads JOIN peaks USING (user_id, documents)
GROUP BY user_id, documents
