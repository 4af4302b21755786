WITH daily AS (
    SELECT uuid, host_id, created_at::DATE AS sent_on,
        (CASE WHEN json_valid(payload) THEN payload END)->'$.settings' AS settings
    FROM usage_pings WHERE uuid IS NOT NULL AND host_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uuid, host_id, sent_on ORDER BY created_at DESC, id DESC) = 1
), reported AS (
    SELECT uuid, host_id, sent_on, key AS setting_name, atom->>'$' AS setting_value,
        row_number() OVER (PARTITION BY uuid, host_id, key ORDER BY sent_on)
            - row_number() OVER (PARTITION BY uuid, host_id, key, setting_value ORDER BY sent_on)
            AS island
    FROM daily, json_each(settings)
    WHERE json_type(settings) = 'OBJECT' AND type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
)
SELECT uuid, host_id, setting_name, min(sent_on) AS valid_from,
    lead(min(sent_on)) OVER (PARTITION BY uuid, host_id, setting_name ORDER BY min(sent_on))
        AS valid_to,
    setting_value, count(*) AS observation_count
FROM reported GROUP BY uuid, host_id, setting_name, setting_value, island
