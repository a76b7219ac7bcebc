-- Programme documents with their stored columns named as the warehouse names them.
SELECT schema_name, id AS intervention_id, created, modified, document_type, number, title, status,
       "start", "end", submission_date, submission_date_prc, review_date_prc, prc_review_document,
       signed_by_agency_date, signed_by_partner_date, population_focus, agreement_id,
       partner_authorized_officer_signatory_id, agency_signatory_id, signed_pd_document,
       country_programme_id, contingency_pd, metadata
FROM interventions
