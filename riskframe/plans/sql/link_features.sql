, ps AS (
  SELECT p.*, st.status
  FROM pairs p LEFT JOIN merchant_status st
    ON st.entity_id = p.linked_id AND st.entity_type = 'merchant'
   AND st.valid_from < p.as_of AND (st.valid_to IS NULL OR p.as_of <= st.valid_to)
),
f AS (
  SELECT ps.*,
    coalesce(starts_with(status, 'fraud_') OR starts_with(status, 'declined_')
             OR status IN ('closed_credit', 'closed_loss', 'closed_collections'), false) AS bad,
    coalesce(status IN ('fraud_application', 'fraud_first_party', 'fraud_third_party',
                        'fraud_manual_decline', 'fraud_auto_decline', 'fraud_identity',
                        'fraud_collusion', 'fraud_bust_out', 'fraud_chargeback',
                        'fraud_laundering', 'fraud_other'), false) AS fraud,
    coalesce(status IN ('declined_policy', 'declined_kyc', 'declined_risk', 'declined_other',
                        'declined_underwriting', 'declined_credit', 'fraud_manual_decline',
                        'fraud_auto_decline'), false) AS decline,
    coalesce(status IN ('closed_credit', 'closed_loss', 'closed_collections',
                        'declined_credit'), false) AS credit,
    coalesce(status = 'fraud_application', false) AS s_fraud_application,
    coalesce(status = 'fraud_first_party', false) AS s_fraud_first_party,
    coalesce(status = 'fraud_third_party', false) AS s_fraud_third_party,
    coalesce(status = 'fraud_manual_decline', false) AS s_fraud_manual_decline,
    ip AND NOT (address_business OR address_home OR address_mail OR bank_account OR name_trade
                OR name_legal OR device OR email OR taxid_business OR taxid_person
                OR phone_business OR phone_home OR owner OR owner_surname OR url) AS ip_only,
    (address_business OR address_home OR address_mail)
      AND NOT (bank_account OR name_trade OR name_legal OR device OR email OR taxid_business
               OR taxid_person OR ip OR phone_business OR phone_home OR owner OR owner_surname
               OR url) AS address_only,
    (taxid_business OR taxid_person OR name_trade OR name_legal OR owner) AS ident,
    (phone_business OR phone_home OR ip OR device OR bank_account) AS infra
  FROM ps
),
g AS (
  SELECT f.*, (ip_only OR address_only) AS weak, (infra AND NOT ident) AS susp1,
         (bank_account AND NOT ident) AS susp3,
         (bank_account OR taxid_person OR owner) AS individual,
         (NOT owner_surname AND (bank_account OR (address_home AND (phone_business OR phone_home OR ip)))) AS household,
         (taxid_business OR (name_trade AND name_legal) OR address_business OR url) AS business
  FROM f
),
agg AS (
  SELECT entity_id, as_of,
    count(*) AS link_ct,
    count_if(fast_15) AS velocity_15_ct,
    count_if(fast_60) AS velocity_60_ct,
    count_if(ip_only) AS ip_only_ct,
    count_if(address_only) AS address_only_ct,
    count_if(bad) AS bad_ct,
    count_if(fraud) AS fraud_ct,
    count_if(decline) AS decline_ct,
    count_if(credit) AS credit_ct,
    count_if(s_fraud_application) AS fraud_application_ct,
    count_if(s_fraud_first_party) AS fraud_first_party_ct,
    count_if(s_fraud_third_party) AS fraud_third_party_ct,
    count_if(s_fraud_manual_decline) AS fraud_manual_decline_ct,
    count_if(fraud AND weak) AS fraud_weak_ct,
    count_if(s_fraud_manual_decline AND weak) AS fraud_manual_decline_weak_ct,
    count_if(decline AND weak) AS decline_weak_ct,
    count_if(credit AND weak) AS credit_weak_ct,
    count_if(credit AND (ident OR bank_account OR email OR url)) AS credit_strong_ct,
    count_if(susp1) AS suspicious_1_ct,
    count_if(susp3 AND bad) AS suspicious_2_ct,
    count_if(susp3) AS suspicious_3_ct,
    count_if(susp1 AND bad) AS suspicious_4_ct,
    count_if(individual) AS individual_ct,
    count_if(individual AND bad) AS individual_bad_ct,
    count_if(household) AS household_ct,
    count_if(household AND bad) AS household_bad_ct,
    count_if(business) AS business_ct,
    count_if(business AND bad) AS business_bad_ct,
    count_if(fast_15 AND bad) AS velocity_15_bad_ct,
    count_if(fast_15 AND fraud) AS velocity_15_fraud_ct,
    count_if(fast_15 AND decline) AS velocity_15_decline_ct,
    count_if(fast_15 AND susp1) AS velocity_15_suspicious_1_ct,
    count_if(fast_15 AND susp1 AND bad) AS velocity_15_suspicious_4_ct,
    count_if(fast_60 AND bad) AS velocity_60_bad_ct,
    count_if(fast_60 AND fraud) AS velocity_60_fraud_ct,
    count_if(fast_60 AND decline) AS velocity_60_decline_ct,
    count_if(fast_60 AND susp1) AS velocity_60_suspicious_1_ct,
    count_if(fast_60 AND susp1 AND bad) AS velocity_60_suspicious_4_ct,
    count_if(address_business) AS address_business_ct,
    count_if(address_home) AS address_home_ct,
    count_if(address_mail) AS address_mail_ct,
    count_if(bank_account) AS bank_account_ct,
    count_if(name_trade) AS name_trade_ct,
    count_if(name_legal) AS name_legal_ct,
    count_if(device) AS device_ct,
    count_if(email) AS email_ct,
    count_if(taxid_business) AS taxid_business_ct,
    count_if(taxid_person) AS taxid_person_ct,
    count_if(ip) AS ip_ct,
    count_if(phone_business) AS phone_business_ct,
    count_if(phone_home) AS phone_home_ct,
    count_if(owner) AS owner_ct,
    count_if(owner_surname) AS owner_surname_ct,
    count_if(url) AS url_ct,
    count_if(name_trade OR name_legal) AS name_ct
  FROM g GROUP BY entity_id, as_of
)
SELECT sp.entity_id, sp.as_of,
  CAST(coalesce(COLUMNS('^.*_ct$'), 0) AS BIGINT),
  year(sp.as_of)::INTEGER AS year, month(sp.as_of)::INTEGER AS month, day(sp.as_of)::INTEGER AS day
FROM link_spine sp LEFT JOIN agg ON agg.entity_id = sp.entity_id AND agg.as_of = sp.as_of
