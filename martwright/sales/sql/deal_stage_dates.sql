WITH renamed AS (
    SELECT *, CASE WHEN stage_name IN ('2-Developing', 'Developing') THEN '2-Scoping'
        WHEN stage_name = '7 - Closing' THEN '7-Closing'
        WHEN stage_name = 'Closed Lost' THEN '8-Closed Lost' ELSE stage_name END AS stage
    FROM opportunity_versions
), dated AS (
    SELECT *, count(DISTINCT stage) OVER (PARTITION BY opportunity_id) AS stages_hit,
        if(stages_hit = 1, created_date, system_modstamp::DATE) AS entered_on
    FROM renamed
)
SELECT opportunity_id,
    min(entered_on) FILTER (stage LIKE '0-%') AS stage_0_date,
    min(entered_on) FILTER (stage LIKE '1-%') AS stage_1_date,
    min(entered_on) FILTER (stage LIKE '2-%') AS stage_2_date,
    min(entered_on) FILTER (stage LIKE '3-%') AS stage_3_date,
    min(entered_on) FILTER (stage LIKE '4-%') AS stage_4_date,
    min(entered_on) FILTER (stage LIKE '5-%') AS stage_5_date,
    min(entered_on) FILTER (stage LIKE '6-%') AS stage_6_date,
    min(entered_on) FILTER (stage LIKE '7-%') AS stage_7_date,
    min(entered_on) FILTER (stage = '8-Closed Lost') AS lost_date,
    min(entered_on) FILTER (stage = 'Closed Won') AS won_date, stages_hit
FROM dated GROUP BY ALL
