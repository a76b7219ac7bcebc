-- Agreement dates and instants, unchanged.
SELECT schema_name, id AS agreement_id, created, modified, "start", "end", signed_by_agency_date, signed_by_partner_date
FROM partner_agreements
