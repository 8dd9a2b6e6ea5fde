SELECT
    line_id,
    campaign_id,
    regexp_extract(line_text, '[a-z0-9]{24}') AS kol_id,
    brand_name AS cooperate_brand_name,
    brand_id AS cooperate_brand_id,
    product_name,
    2 AS invite_type,
    publish_start AS expected_publish_time_start,
    publish_end AS expected_publish_time_end,
    invite_content,
    2 AS contact_type,
    contact_info,
    contact_info AS contact_info_ciphertext,
    0 AS kol_type,
    brand_id AS brand_user_id
FROM link_lines JOIN campaigns USING (campaign_id)
WHERE list_kind = 'invite'
    AND regexp_full_match(line_text, '[\s\v\x85\pZ]*[a-z0-9]{24}[\s\v\x85\pZ]*')
