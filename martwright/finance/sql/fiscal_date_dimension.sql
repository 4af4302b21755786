WITH days AS (
    SELECT unnest(range(DATE '2009-11-01', max(uploaded_at)::DATE + INTERVAL 40 YEAR,
        INTERVAL 1 DAY))::DATE AS date_day
    FROM web_events
), fiscal AS (
    SELECT date_day, strftime(date_day, '%Y%m%d')::INT AS date_id,
        (dayofweek(date_day) + 1)::INT AS day_of_week,
        date_day - (day_of_week - 1) AS first_day_of_week,
        day(last_day(date_day))::INT AS days_in_month,
        (year(date_day) + (month(date_day) > 1)::INT)::INT AS fiscal_year,
        ((month(date_day) + 10) % 12 // 3 + 1)::INT AS fiscal_quarter,
        ((month(date_day) + 10) % 12 + 1)::INT AS month_of_fiscal_year,
        format('FY{:02d}-Q{}', fiscal_year % 100, fiscal_quarter) AS fiscal_quarter_name
    FROM days
)
SELECT *, min(date_day) OVER same_quarter AS first_day_of_fiscal_quarter,
    max(date_day) OVER same_quarter AS last_day_of_fiscal_quarter,
    (90 - (last_day_of_fiscal_quarter - date_day))::INT AS quarter_day_normalised,
    (12 - (last_day_of_fiscal_quarter - date_day) // 7)::INT AS quarter_week_normalised,
    strftime(date_day, '%m-%d') IN ('01-01', '12-25', '12-26') AS is_holiday
FROM fiscal WINDOW same_quarter AS (PARTITION BY fiscal_year, fiscal_quarter)
