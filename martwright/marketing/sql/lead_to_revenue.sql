WITH live AS (
    SELECT * FROM opportunity_versions
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1
        AND NOT is_deleted
), deals AS (
    SELECT opportunity_id, ultimate_parent_account_id AS family_id, order_type, close_date, net_arr,
        stage_name = 'Closed Won' AS is_won
    FROM live LEFT JOIN crm_accounts USING (account_id)
), people AS (
    SELECT person_id, ultimate_parent_account_id AS family_id, lead_source,
        p.created_at::DATE AS inquiry_date, qualified_at::DATE AS mql_date,
        (SELECT count(DISTINCT touchpoint_id) FROM marketing_touchpoints AS t
            WHERE t.person_id = p.person_id AND NOT t.is_deleted AND opportunity_id IS NULL)
            AS touch_count
    FROM crm_people AS p LEFT JOIN crm_accounts USING (account_id)
), pairs AS (
    SELECT *, CASE WHEN close_date > mql_date THEN order_type
        WHEN close_date < mql_date THEN 'Growth' END AS offer
    FROM people FULL JOIN deals USING (family_id)
)
SELECT person_id, opportunity_id, family_id, lead_source, inquiry_date, mql_date, touch_count,
    first(offer) OVER (
        PARTITION BY person_id ORDER BY offer <> 'New', offer <> 'Growth', offer
    ) AS mql_order_type,
    close_date, net_arr, is_won,
    family_id IS NULL
        OR count(*) FILTER (is_won AND order_type = 'New') OVER (PARTITION BY family_id) = 0
        AS is_first_order_available
FROM pairs
