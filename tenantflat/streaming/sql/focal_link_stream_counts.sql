-- Per document seen in either link table: link rows of each kind and distinct members.
SELECT schema_name, intervention_id,
       CAST(sum(CASE WHEN kind = 'agency' THEN 1 ELSE 0 END) AS BIGINT) AS agency_links,
       CAST(sum(CASE WHEN kind = 'partner' THEN 1 ELSE 0 END) AS BIGINT) AS partner_links,
       count(DISTINCT (kind, member)) AS distinct_members
FROM (
    SELECT schema_name, intervention_id, 'agency' AS kind, user_id AS member FROM intervention_agency_focal_points
    UNION ALL
    SELECT schema_name, intervention_id, 'partner', partnerstaffmember_id FROM intervention_partner_focal_points
) l
GROUP BY schema_name, intervention_id
