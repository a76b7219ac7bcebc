SELECT i.schema_name, i.id AS intervention_id, i.submission_date, a.partner_id,
  (SELECT arg_max(f.id, (f.start, f.id)) FROM partner_agreements f
   WHERE f.schema_name = i.schema_name AND f.partner_id = a.partner_id
     AND f.start <= i.submission_date AND i.submission_date <= f."end") AS in_force_agreement_id
FROM interventions i
LEFT JOIN partner_agreements a ON a.schema_name = i.schema_name AND a.id = i.agreement_id
