-- Usable edges: merchant edges from trusted sources on the 16 link attributes, with a
-- value, started by the latest spine time, and not on the stop list.
WITH named AS (
  SELECT e.*,
         CASE WHEN e.attr_subtype IS NULL OR e.attr_subtype = '' OR e.attr_subtype = e.attr_type
                   OR e.attr_subtype = 'owner'
              THEN e.attr_type ELSE e.attr_type || '_' || e.attr_subtype END AS attribute,
         CASE WHEN e.attr_type IN ('bank', 'taxid') THEN e.attr_subtype END AS stop_sub
  FROM merchant_edges e
  WHERE e.entity_type = 'merchant'
    AND e.source NOT IN ('marketing_list', 'partner_feed')
    AND e.attr_value IS NOT NULL
    AND e.start_ts <= (SELECT max(as_of) FROM link_spine)
),
usable AS (
  SELECT n.entity_id, n.source_row_id, n.attribute, n.attr_value, n.start_ts, n.end_ts,
         n.modified_ts
  FROM named n
  WHERE n.attribute IN ('address_business', 'address_home', 'address_mail', 'bank_account',
                        'name_trade', 'name_legal', 'device', 'email', 'taxid_business',
                        'taxid_person', 'ip', 'phone_business', 'phone_home', 'owner',
                        'owner_surname', 'url')
    AND NOT EXISTS (
      SELECT 1 FROM stop_values s
      WHERE s.attr_type = n.attr_type AND s.attr_value = n.attr_value
        AND (CASE WHEN s.attr_type IN ('bank', 'taxid') THEN s.attr_subtype END)
            IS NOT DISTINCT FROM n.stop_sub)
)
