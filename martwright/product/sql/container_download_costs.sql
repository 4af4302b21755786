WITH newest AS (
    SELECT * FROM namespace_copies
    WHERE right(_task_instance, 8) = (SELECT max(right(_task_instance, 8)) FROM namespace_copies)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _uploaded_at DESC) = 1
), entries AS (
    SELECT dt, CASE WHEN json_valid(log_line) THEN log_line END AS entry,
        entry->>'correlation_id' AS correlation_id, entry->>'msg' AS msg,
        [try_cast(part AS BIGINT) FOR part IN string_split(entry->>'remote_ip', '.')] AS octets,
        CASE WHEN regexp_full_match(entry->>'remote_ip', '([0-9]{1,3}\.){3}[0-9]{1,3}')
            AND list_max(octets) <= 255
            THEN octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4]
        END AS address
    FROM registry_logs
), scopes AS (
    SELECT address, arg_max(cloud_scope, first_ip) AS scope
    FROM entries JOIN ip_ranges ON address BETWEEN first_ip AND last_ip
    WHERE cloud_scope IS NOT NULL GROUP BY address
), traffic AS (
    SELECT try_cast(download.entry->>'time' AS TIMESTAMP)::DATE AS downloaded_date,
        download.entry->>'root_repo' AS root_repo, download.entry->>'vars_name' AS vars_name,
        coalesce(scope, 'Non-Cloud') AS cloud_scope, count(*) AS download_count,
        sum(try_cast(download.entry->>'size_bytes' AS BIGINT))::BIGINT AS total_bytes
    FROM entries AS download
    JOIN entries AS request USING (dt, correlation_id)
    LEFT JOIN scopes ON scopes.address = request.address
    WHERE download.msg = 'blob downloaded' AND request.msg = 'access'
    GROUP BY ALL
), owners AS (
    SELECT * FROM newest QUALIFY id = min(id) OVER (PARTITION BY namespace_path)
)
SELECT downloaded_date, id AS namespace_id,
    CASE WHEN visibility_level = 'public' THEN vars_name
        WHEN visibility_level IN ('internal', 'private') THEN visibility_level || ' - masked'
    END AS container_path,
    cloud_scope, download_count, total_bytes, total_bytes / 2 ** 30 * 0.066 AS est_cost
FROM traffic LEFT JOIN owners ON namespace_path = root_repo
