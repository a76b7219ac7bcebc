-- Focal-point links stored more than once, with their number of copies.
SELECT 'agency' AS link_table, schema_name, intervention_id, user_id AS member_id, count(*) AS copies
FROM intervention_agency_focal_points GROUP BY schema_name, intervention_id, user_id HAVING count(*) > 1
UNION ALL
SELECT 'partner', schema_name, intervention_id, partnerstaffmember_id, count(*)
FROM intervention_partner_focal_points GROUP BY schema_name, intervention_id, partnerstaffmember_id HAVING count(*) > 1
