WITH copies AS (
    SELECT *, strptime(right(_task_instance, 8), '%Y%m%d')::DATE AS copy_day
    FROM namespace_copies
    QUALIFY row_number() OVER (PARTITION BY id, copy_day ORDER BY _uploaded_at DESC) = 1
), starts AS (
    SELECT id, copy_day AS started_on FROM copies
    QUALIFY plan_name = 'trial'
        AND lag(plan_name) OVER (PARTITION BY id ORDER BY copy_day) IS DISTINCT FROM 'trial'
), other_plans AS (
    SELECT * FROM copies WHERE plan_name IS DISTINCT FROM 'trial'
)
SELECT starts.id AS namespace_id,
    (row_number() OVER (PARTITION BY starts.id ORDER BY started_on))::INT AS trial_number,
    started_on, copy_day AS ended_on, plan_name AS next_plan,
    CASE WHEN copy_day IS NULL THEN 'Running'
        WHEN plan_name IN ('premium', 'ultimate') THEN 'Converted' ELSE 'Lapsed' END AS outcome,
    started_on = max(started_on) OVER (PARTITION BY starts.id) AS is_latest_trial
FROM starts ASOF LEFT JOIN other_plans ON other_plans.id = starts.id AND started_on < copy_day
