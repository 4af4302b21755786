WITH pings AS (
    SELECT DISTINCT id AS ping_id,
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.topology.nodes[*]') AS nodes
    FROM usage_pings WHERE json_valid(payload)
), per_node AS (
    SELECT *, unnest(if(len(nodes) = 0, [NULL], range(len(nodes)))) AS node_index FROM pings
), listed AS (
    SELECT *, nodes[node_index + 1] AS node, node->>'$.services[*]' AS services FROM per_node
), per_service AS (
    SELECT *, unnest(if(len(services) > 0, range(len(services)), [NULL])) AS service_index
    FROM listed
)
SELECT ping_id, node_index::INT AS node_index, service_index::INT AS service_index,
    len(nodes)::INT AS node_count, try_cast(node->>'cpus' AS INT) AS cpus,
    services[service_index + 1] AS service_name
FROM per_service
