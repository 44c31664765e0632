-- Standard scores of the flagged rows.
-- uses: ad_rows
SELECT date_id, brand, campaign_name, status, region, spend_inr::DOUBLE AS spend_inr, cpc_inr, spend_z, cpc_z
FROM ad_rows
WHERE is_unusual_spend + is_unusual_cpc > 0
