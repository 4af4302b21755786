WITH latest AS (
    SELECT id AS ping_id, (CASE WHEN json_valid(payload) THEN payload END)->'$.settings' AS settings
    FROM usage_pings WHERE uuid IS NOT NULL AND host_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid, host_id ORDER BY created_at DESC, id DESC) = 1
), members AS (
    SELECT ping_id, key AS setting_name, atom->>'$' AS setting_value
    FROM latest, json_each(settings)
    WHERE json_type(settings) = 'OBJECT' AND type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
), names AS (
    SELECT setting_name,
        (row_number() OVER (ORDER BY count(*) DESC, setting_name))::INT AS column_position
    FROM members GROUP BY setting_name
)
SELECT setting_name, setting_value, count(*) AS installation_count, column_position
FROM latest CROSS JOIN names LEFT JOIN members USING (ping_id, setting_name) GROUP BY ALL
