SELECT *,
       upper(replace(regexp_replace(community_name_en, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
                     'ß', 'ss')) AS zone_name,
       CASE WHEN regexp_full_match(load_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(load_timestamp AS TIMESTAMP) END AS loaded_at
FROM (FROM zone_releases UNION ALL BY NAME FROM raw_zones)
