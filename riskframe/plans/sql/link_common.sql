, clean AS (
  SELECT DISTINCT entity_id, attribute, attr_value, start_ts FROM usable
),
deg AS (
  SELECT attribute, attr_value FROM clean GROUP BY attribute, attr_value
  HAVING count(DISTINCT entity_id) BETWEEN 2 AND 999
),
sv AS (
  SELECT c.entity_id, c.attribute, c.attr_value, c.start_ts
  FROM clean c JOIN deg USING (attribute, attr_value)
),
spine AS (SELECT DISTINCT entity_id, as_of FROM link_spine),
-- one row per pair of edges (seed edge, linked edge) on the same shared value, both
-- started before the spine time
em AS (
  SELECT s.entity_id, s.as_of, b.entity_id AS linked_id, a.attribute, a.attr_value,
         abs(date_diff('day', CAST(a.start_ts AS DATE), CAST(b.start_ts AS DATE))) AS gap
  FROM spine s
  JOIN sv a ON a.entity_id = s.entity_id AND a.start_ts < s.as_of
  JOIN sv b ON b.attribute = a.attribute AND b.attr_value = a.attr_value
           AND b.entity_id <> a.entity_id AND b.start_ts < s.as_of
),
pairs AS (
  SELECT entity_id, as_of, linked_id,
         count(DISTINCT attribute || chr(1) || attr_value) AS n_shared,
         min(gap) <= 15 AS fast_15, min(gap) <= 60 AS fast_60,
         bool_or(attribute = 'address_business') AS address_business,
         bool_or(attribute = 'address_home') AS address_home,
         bool_or(attribute = 'address_mail') AS address_mail,
         bool_or(attribute = 'bank_account') AS bank_account,
         bool_or(attribute = 'name_trade') AS name_trade,
         bool_or(attribute = 'name_legal') AS name_legal,
         bool_or(attribute = 'device') AS device,
         bool_or(attribute = 'email') AS email,
         bool_or(attribute = 'taxid_business') AS taxid_business,
         bool_or(attribute = 'taxid_person') AS taxid_person,
         bool_or(attribute = 'ip') AS ip,
         bool_or(attribute = 'phone_business') AS phone_business,
         bool_or(attribute = 'phone_home') AS phone_home,
         bool_or(attribute = 'owner') AS owner,
         bool_or(attribute = 'owner_surname') AS owner_surname,
         bool_or(attribute = 'url') AS url
  FROM em GROUP BY entity_id, as_of, linked_id
  HAVING bool_or(attribute <> 'owner_surname')
)
