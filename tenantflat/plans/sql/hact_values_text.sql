-- Each partner's assurance document as warehouse text; a null becomes the text 'null'.
SELECT schema_name, id AS partner_organization_id, coalesce(hact_values, 'null') AS hact_values
FROM partner_orgs
