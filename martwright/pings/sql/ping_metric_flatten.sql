WITH pings AS (
    SELECT DISTINCT id AS ping_id, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM usage_pings WHERE uuid IS NOT NULL AND NOT contains(app_version, 'VERSION')
), nodes AS (
    SELECT ping_id, replace(regexp_replace(fullkey, '^\$\.?', ''), '"', '') AS metrics_path,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS value_type,
        atom->>'$' AS content,
        CASE WHEN value_type = 'number' THEN try_cast(content AS DOUBLE) END AS number
    FROM pings, json_tree(document) WHERE fullkey <> '$'
)
SELECT ping_id, metrics_path, value_type, if(number = -1, 0, number) AS metric_number,
    if(value_type IN ('string', 'boolean'), content, NULL) AS metric_text,
    coalesce(number = -1, false) AS has_timed_out
FROM nodes
