WITH deals AS (
    SELECT * FROM opportunity_versions
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1
        AND NOT is_deleted
), touches AS (
    SELECT t.*, created_date, net_arr,
        coalesce('deal ' || t.opportunity_id, 'person ' || t.person_id) AS journey,
        row_number() OVER (PARTITION BY journey ORDER BY touched_at, touchpoint_id) AS place,
        min(created_at) OVER (PARTITION BY journey) AS lead_since
    FROM (SELECT DISTINCT * FROM marketing_touchpoints) AS t
    LEFT JOIN crm_people USING (person_id) LEFT JOIN deals USING (opportunity_id)
    WHERE NOT t.is_deleted AND touched_at IS NOT NULL
), marked AS (
    SELECT *, max(if(touched_at <= lead_since, place, 1)) OVER (PARTITION BY journey) AS lead_place,
        max(if(touched_at::DATE <= created_date, place, 1)) OVER (PARTITION BY journey) AS deal_place
    FROM touches
), counted AS (
    SELECT *, (place = 1)::INT + (place = lead_place)::INT AS u_marks,
        u_marks + (place = deal_place)::INT AS w_marks,
        u_marks = 0 AND place < lead_place AS is_u_other,
        w_marks = 0 AND place < greatest(lead_place, deal_place) AS is_w_other,
        count(*) FILTER (is_u_other) OVER (PARTITION BY journey) AS u_others,
        count(*) FILTER (is_w_other) OVER (PARTITION BY journey) AS w_others
    FROM marked
)
SELECT touchpoint_id, if(opportunity_id IS NULL, 'person', 'deal') AS grain,
    person_id, opportunity_id, campaign_id, (place = 1)::DOUBLE AS first_weight,
    if(is_u_other, 0.2 / u_others, u_marks * if(u_others = 0, 0.5, 0.4)) AS u_weight,
    if(grain = 'deal', if(is_w_other, 0.1 / w_others, w_marks * if(w_others = 0, 1 / 3, 0.3)), NULL)
        AS w_weight,
    first_weight * net_arr AS first_net_arr, u_weight * net_arr AS u_net_arr,
    w_weight * net_arr AS w_net_arr
FROM counted
