WITH builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), months AS (
    SELECT date_trunc('month', created_at)::DATE AS period_start, count(*) AS observed
    FROM builds WHERE created_at IS NOT NULL GROUP BY ALL
), business_days AS (
    SELECT today::DATE AS period_start, count(id) AS observed
    FROM range(DATE '2023-02-01', DATE '2024-02-01', INTERVAL 1 DAY) AS spine(today)
    LEFT JOIN builds ON created_at::DATE = today
    WHERE isodow(today) <= 5 AND strftime(today, '%m-%d') NOT IN ('01-01', '12-25', '12-26')
    GROUP BY ALL
), checks AS (
    SELECT 'monthly_spike' AS check_name, *,
        avg(observed) OVER () + stddev_samp(observed) OVER () AS threshold
    FROM months
    UNION ALL SELECT 'daily_minimum', *, avg(observed) OVER () / 2 FROM business_days
    UNION ALL SELECT 'row_count', DATE '2024-02-01', count(*), 1000 FROM builds
    UNION ALL SELECT 'duration_sum', DATE '2024-02-01',
        coalesce(sum(date_diff('second', started_at, finished_at)), 0)::BIGINT, 100000
    FROM builds
)
SELECT *, if(check_name = 'monthly_spike', observed > threshold, observed < threshold) IS TRUE
    AS is_failing
FROM checks
