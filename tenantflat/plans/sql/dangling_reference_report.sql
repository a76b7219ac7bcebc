-- Per tenant and foreign key: references that are null, dangling (no such id) or matched.
-- Tenant tables match within the tenant; user ids match app_users.
WITH refs AS (
    SELECT 'partner_agreements.partner_id' AS fk_column, r.schema_name, r.partner_id AS k,
           EXISTS (SELECT 1 FROM partner_orgs t WHERE t.schema_name = r.schema_name AND t.id = r.partner_id) AS hit
    FROM partner_agreements r
    UNION ALL
    SELECT 'partner_agreements.partner_manager_id', r.schema_name, r.partner_manager_id,
           EXISTS (SELECT 1 FROM partner_staff t WHERE t.schema_name = r.schema_name AND t.id = r.partner_manager_id)
    FROM partner_agreements r
    UNION ALL
    SELECT 'partner_agreements.signed_by_id', r.schema_name, r.signed_by_id,
           EXISTS (SELECT 1 FROM app_users t WHERE t.id = r.signed_by_id)
    FROM partner_agreements r
    UNION ALL
    SELECT 'interventions.agreement_id', r.schema_name, r.agreement_id,
           EXISTS (SELECT 1 FROM partner_agreements t WHERE t.schema_name = r.schema_name AND t.id = r.agreement_id)
    FROM interventions r
    UNION ALL
    SELECT 'interventions.partner_authorized_officer_signatory_id', r.schema_name, r.partner_authorized_officer_signatory_id,
           EXISTS (SELECT 1 FROM partner_staff t WHERE t.schema_name = r.schema_name AND t.id = r.partner_authorized_officer_signatory_id)
    FROM interventions r
    UNION ALL
    SELECT 'interventions.agency_signatory_id', r.schema_name, r.agency_signatory_id,
           EXISTS (SELECT 1 FROM app_users t WHERE t.id = r.agency_signatory_id)
    FROM interventions r
    UNION ALL
    SELECT 'partner_staff.partner_id', r.schema_name, r.partner_id,
           EXISTS (SELECT 1 FROM partner_orgs t WHERE t.schema_name = r.schema_name AND t.id = r.partner_id)
    FROM partner_staff r
    UNION ALL
    SELECT 'intervention_agency_focal_points.user_id', r.schema_name, r.user_id,
           EXISTS (SELECT 1 FROM app_users t WHERE t.id = r.user_id)
    FROM intervention_agency_focal_points r
    UNION ALL
    SELECT 'intervention_agency_focal_points.intervention_id', r.schema_name, r.intervention_id,
           EXISTS (SELECT 1 FROM interventions t WHERE t.schema_name = r.schema_name AND t.id = r.intervention_id)
    FROM intervention_agency_focal_points r
    UNION ALL
    SELECT 'intervention_partner_focal_points.partnerstaffmember_id', r.schema_name, r.partnerstaffmember_id,
           EXISTS (SELECT 1 FROM partner_staff t WHERE t.schema_name = r.schema_name AND t.id = r.partnerstaffmember_id)
    FROM intervention_partner_focal_points r
    UNION ALL
    SELECT 'intervention_partner_focal_points.intervention_id', r.schema_name, r.intervention_id,
           EXISTS (SELECT 1 FROM interventions t WHERE t.schema_name = r.schema_name AND t.id = r.intervention_id)
    FROM intervention_partner_focal_points r
)
SELECT schema_name, fk_column,
       CAST(sum(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       CAST(sum(CASE WHEN k IS NOT NULL AND NOT hit THEN 1 ELSE 0 END) AS BIGINT) AS dangling_count,
       CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS matched_count
FROM refs
GROUP BY schema_name, fk_column
