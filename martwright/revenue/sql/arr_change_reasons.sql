WITH counted AS (
    SELECT *, unnest(range(
        date_trunc('month', effective_start_date),
        least(date_trunc('month', effective_end_date), DATE '2024-02-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM subscription_charges
    WHERE subscription_status IN ('Active', 'Cancelled') AND charge_type = 'Recurring' AND mrr <> 0
), monthly AS (
    SELECT subscription_name, arr_month, (1200 * sum(mrr))::HUGEINT AS cents, sum(quantity) AS seats,
        max(coalesce(list_position(['Starter', 'Premium', 'Ultimate'], product_tier), 0)) AS tier
    FROM counted GROUP BY ALL
), spine AS (
    SELECT subscription_name, unnest(generate_series(min(arr_month),
        least(max(arr_month) + INTERVAL 1 MONTH, DATE '2024-01-01'),
        INTERVAL 1 MONTH))::DATE AS arr_month
    FROM monthly GROUP BY subscription_name
), paired AS (
    SELECT subscription_name, arr_month,
        coalesce(cents, 0) AS new_cents, coalesce(lag(cents) OVER series, 0) AS old_cents,
        coalesce(seats, 0) AS new_seats, coalesce(lag(seats) OVER series, 0) AS old_seats,
        coalesce(tier, 0) <> coalesce(lag(tier) OVER series, 0) AS changed_tier,
        old_cents * (new_seats - old_seats) AS seat_gap,
        new_cents * old_seats - old_cents * new_seats AS price_gap,
        old_seats * new_seats AS seat_product
    FROM spine LEFT JOIN monthly USING (subscription_name, arr_month)
    WINDOW series AS (PARTITION BY subscription_name ORDER BY arr_month)
), effects AS (
    SELECT *,
        CASE WHEN new_seats = old_seats OR old_seats < 0 THEN 0 WHEN old_seats = 0 THEN new_cents
            ELSE sign(seat_gap) * ((2 * abs(seat_gap) + old_seats) // (2 * old_seats))
        END::DECIMAL(30, 0) * 0.01 AS seat_effect,
        CASE WHEN seat_product = 0 THEN 0 ELSE sign(price_gap * seat_product)
            * ((2 * abs(price_gap) + abs(seat_product)) // (2 * abs(seat_product)))
        END::DECIMAL(30, 0) * 0.01 AS per_seat,
        CASE WHEN seat_product = 0 THEN 0 ELSE sign(price_gap * old_seats)
            * ((2 * abs(price_gap) + abs(old_seats)) // (2 * abs(old_seats)))
        END::DECIMAL(30, 0) * 0.01 AS price_effect
    FROM paired
)
SELECT subscription_name, arr_month, (new_seats - old_seats)::BIGINT AS seat_change_quantity,
    seat_effect::DECIMAL(38, 2) AS seat_change_arr,
    per_seat::DECIMAL(38, 2) AS price_per_seat_change,
    if(changed_tier, price_effect, 0)::DECIMAL(38, 2) AS tier_change_arr,
    if(changed_tier, 0, price_effect)::DECIMAL(38, 2) AS price_change_arr
FROM effects
