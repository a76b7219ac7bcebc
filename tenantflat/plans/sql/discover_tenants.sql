-- Schemas that hold the interventions table, names exactly as stored.
SELECT DISTINCT table_schema AS schema_name FROM schema_catalog WHERE table_name = 'interventions'
