, ps AS (
  SELECT p.entity_id, p.as_of, st.status
  FROM pairs p LEFT JOIN merchant_status st
    ON st.entity_id = p.linked_id AND st.entity_type = 'merchant'
   AND st.valid_from < p.as_of AND (st.valid_to IS NULL OR p.as_of <= st.valid_to)
),
agg AS (
  SELECT entity_id, as_of, count(*) AS link_ct,
         count(*) FILTER (WHERE starts_with(status, 'fraud_') OR starts_with(status, 'declined_')
                          OR status IN ('closed_credit', 'closed_loss', 'closed_collections')) AS bad_ct
  FROM ps GROUP BY entity_id, as_of
)
SELECT sp.entity_id, sp.as_of, coalesce(agg.link_ct, 0)::BIGINT AS link_ct,
       coalesce(agg.bad_ct, 0)::BIGINT AS bad_ct
FROM link_spine sp LEFT JOIN agg ON agg.entity_id = sp.entity_id AND agg.as_of = sp.as_of
