WITH addresses AS (
    SELECT DISTINCT source_ip,
        [try_cast(part AS SMALLINT)::BIGINT FOR part IN string_split(source_ip, '.')] AS octets,
        octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] AS address
    FROM usage_pings WHERE regexp_full_match(source_ip, '([0-9]{1,3}\.){3}[0-9]{1,3}')
)
SELECT sha256(source_ip || 'ip-salt') AS ip_hash, cidr_block, country_code
FROM addresses JOIN ip_ranges ON address BETWEEN first_ip AND last_ip
WHERE list_max(octets) <= 255
QUALIFY first_ip = max(first_ip) OVER (PARTITION BY source_ip)
