-- Distinct documents each (agency user, partner staff member) pair follows together.
SELECT a.schema_name, a.user_id, p.partnerstaffmember_id AS staff_id, count(*) AS documents
FROM (SELECT DISTINCT schema_name, intervention_id, user_id FROM intervention_agency_focal_points) a
JOIN (SELECT DISTINCT schema_name, intervention_id, partnerstaffmember_id FROM intervention_partner_focal_points) p
  ON a.schema_name = p.schema_name AND a.intervention_id = p.intervention_id
GROUP BY a.schema_name, a.user_id, p.partnerstaffmember_id
