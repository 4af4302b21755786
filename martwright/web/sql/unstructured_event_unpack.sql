WITH single AS (
    SELECT *,
        (CASE WHEN json_valid(unstruct_event) THEN unstruct_event END)->'$.data.data' AS fields
    FROM web_events QUALIFY count(*) OVER (PARTITION BY event_id) = 1
)
SELECT event_id, event_name,
    if(event_name = 'link_click', fields->>'targetUrl', NULL) AS lc_target_url,
    if(event_name = 'link_click', fields->>'elementId', NULL) AS lc_element_id,
    if(event_name = 'change_form', fields->>'formId', NULL) AS cf_form_id,
    if(event_name = 'submit_form', fields->>'formId', NULL) AS sf_form_id,
    if(event_name = 'focus_form', fields->>'formId', NULL) AS ff_form_id,
    if(event_name = 'track_timing', fields->>'variable', NULL) AS tt_variable,
    if(event_name = 'track_timing', try_cast(fields->>'timing' AS BIGINT), NULL) AS tt_timing,
    if(event_name IN ('change_form', 'submit_form', 'focus_form'), 'masked', NULL) AS form_value,
    (unstruct_event <> '' AND NOT json_valid(unstruct_event)) IS TRUE AS is_bad
FROM single WHERE event_type = 'unstruct'
