-- Each document's metadata as JSON text of the same value; SQL null becomes JSON null.
SELECT schema_name, id AS intervention_id, CAST(json(coalesce(metadata, 'null')) AS VARCHAR) AS metadata
FROM interventions
