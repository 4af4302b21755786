WITH deals AS (
    SELECT * FROM opportunity_versions
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1
), days AS (
    SELECT opportunity_id AS deal,
        unnest(range(min(system_modstamp)::DATE, DATE '2024-02-01', INTERVAL 1 DAY))::DATE AS today
    FROM opportunity_versions GROUP BY opportunity_id
), states AS (
    SELECT *,
        (date_trunc('quarter', today - INTERVAL 1 MONTH) + INTERVAL 1 MONTH)::DATE AS quarter_start,
        (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end
    FROM days ASOF JOIN opportunity_versions ON opportunity_id = deal AND today + 1 > system_modstamp
), spans AS (
    SELECT opportunity_id, quarter_start, quarter_end, min(today) AS first_date,
        max(today) AS last_date, first(net_arr ORDER BY today) AS start_net_arr,
        last(net_arr ORDER BY today) AS end_net_arr,
        first(is_web_purchase ORDER BY today) AS came_by_web,
        first(created_date ORDER BY today) AS created_on
    FROM states
    WHERE NOT is_deleted AND close_date BETWEEN quarter_start AND quarter_end
        AND NOT regexp_matches(stage_name, '^(0|9|10)-')
    GROUP BY ALL
), movements AS (
    SELECT opportunity_id, quarter_start, first_date, end_net_arr,
        if(close_date BETWEEN quarter_start AND quarter_end, close_date, last_date + 1) AS resolved_on,
        CASE WHEN came_by_web THEN '4. Web Direct'
            WHEN 90 - (quarter_end - first_date) <= 5 THEN '1. Starting'
            WHEN created_on BETWEEN quarter_start AND quarter_end THEN '2. Created & Landed'
            ELSE '3. Pulled in' END AS entry_type,
        CASE WHEN close_date NOT BETWEEN quarter_start AND quarter_end
                THEN if(90 - (quarter_end - last_date) >= 75, 'Slipped', 'Pushed Out')
            ELSE coalesce(list_filter(['Won', 'Lost', 'Unqualified', 'Duplicate'],
                lambda word: contains(stage_name, word))[1], 'Open') END AS resolution
    FROM spans JOIN deals USING (opportunity_id)
)
SELECT opportunity_id, today AS report_date, (90 - (quarter_end - today))::INT AS quarter_day,
    entry_type, if(today >= resolved_on, resolution, 'Open') AS status,
    if(status = 'Open', net_arr, end_net_arr) AS net_arr
FROM movements JOIN states USING (opportunity_id, quarter_start) WHERE today >= first_date
