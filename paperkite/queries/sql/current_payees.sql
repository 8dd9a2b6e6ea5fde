-- uses: read_registrations
SELECT
    registration_id, red_id, nickname, cloud_name, cloud_phone,
    regexp_replace(cloud_bank_number, '[\s\v\x85\pZ]', '', 'g') AS cloud_bank_number,
    cloud_id_number, registered_at
FROM read_registrations
WHERE registered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account ORDER BY registered_at DESC, registration_id) = 1
