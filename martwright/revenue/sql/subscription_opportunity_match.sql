WITH deals AS (
    SELECT * FROM opportunity_versions
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1
), invoices AS (
    SELECT subscription_name, invoice_number, sum(tcv) AS tcv, max(quantity) AS seats
    FROM subscription_charges
    WHERE subscription_status IN ('Active', 'Cancelled') AND charge_type = 'Recurring'
        AND invoice_number IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT subscription_name, invoices.invoice_number, opportunity_id,
        if(amount = tcv, 5, 0) + if(contains(
            regexp_replace(opportunity_name, '[^A-Za-z0-9]', '-', 'g'), '-' || abs(seats)), 5, 0)
            AS score
    FROM invoices LEFT JOIN deals ON deals.invoice_number = invoices.invoice_number AND NOT is_deleted
)
SELECT subscription_name, invoice_number, count(opportunity_id) AS candidate_count,
    first(opportunity_id ORDER BY score DESC, opportunity_id) AS opportunity_id,
    max(score) FILTER (scored.opportunity_id IS NOT NULL) AS match_score
FROM scored GROUP BY 1, 2
