WITH monthly_pings AS (
    SELECT *, date_trunc('month', created_at)::DATE AS ping_month,
        CASE WHEN json_valid(payload) THEN payload END AS document
    FROM usage_pings
    WHERE uuid IS NOT NULL AND host_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uuid, host_id, ping_month ORDER BY created_at DESC, id DESC) = 1
), versioned AS (
    SELECT *, [try_cast(part AS INT)
        FOR part IN string_split(regexp_extract(app_version, '^[0-9]+\.[0-9]+'), '.')] AS numbers
    FROM monthly_pings WHERE regexp_matches(app_version, '^[0-9]+\.[0-9]+')
)
SELECT replace(fullkey[3:], '"', '') AS metrics_path,
    if(edition = 'CE', 'CE', 'EE') AS main_edition, app_version ILIKE '%-pre' AS is_prerelease,
    array_to_string(min(numbers), '.') AS first_version,
    array_to_string(max(numbers), '.') AS last_version,
    count(DISTINCT (uuid, host_id)) AS installation_count
FROM versioned, json_tree(document)
WHERE type IN ('BIGINT', 'UBIGINT') AND try_cast(atom AS BIGINT) <> -1
    AND NOT contains(fullkey, '[')
GROUP BY 1, 2, 3
