WITH pings AS (
    SELECT DISTINCT * FROM usage_pings
    WHERE uuid IS NOT NULL AND NOT contains(app_version, 'VERSION')
)
SELECT id AS ping_id, md5(concat(host_id, '-', uuid)) AS installation_id,
    if(edition = 'CE', 'CE', 'EE') AS main_edition,
    CASE WHEN edition IN ('CE', 'EE Free') OR license_expires_on < created_at THEN 'Core'
        WHEN edition IN ('EE', 'EES') THEN 'Starter' WHEN edition = 'EEP' THEN 'Premium'
        WHEN edition = 'EEU' THEN 'Ultimate' END AS product_tier,
    try_cast(regexp_extract(app_version, '^([0-9]+)\.([0-9]+)', 1) AS INT) AS major_version,
    try_cast(regexp_extract(app_version, '^([0-9]+)\.([0-9]+)', 2) AS INT) AS minor_version,
    app_version ILIKE '%-pre' AS is_prerelease,
    row_number() OVER (PARTITION BY uuid, host_id, date_trunc('month', created_at)
        ORDER BY created_at DESC, id DESC) = 1 AS is_last_ping_of_month,
    row_number() OVER (PARTITION BY uuid, host_id, date_trunc('week', created_at + INTERVAL 1 DAY)
        ORDER BY created_at DESC, id DESC) = 1 AS is_last_ping_of_week
FROM pings
