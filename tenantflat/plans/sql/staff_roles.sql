-- Per partner staff member: agreements managed, documents signed and documents followed.
SELECT s.schema_name, s.id AS staff_id,
       (SELECT count(*) FROM partner_agreements a WHERE a.schema_name = s.schema_name AND a.partner_manager_id = s.id) AS managed_agreements,
       (SELECT count(*) FROM interventions i WHERE i.schema_name = s.schema_name AND i.partner_authorized_officer_signatory_id = s.id) AS signed_documents,
       (SELECT count(DISTINCT l.intervention_id) FROM intervention_partner_focal_points l WHERE l.schema_name = s.schema_name AND l.partnerstaffmember_id = s.id) AS focal_point_documents
FROM partner_staff s
