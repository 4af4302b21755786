WITH used AS (
    SELECT l.department_id, l.period_month, budget_category AS category,
        coalesce(amount, 0)::DECIMAL(24, 2) AS amount, if(subsidiary = 'HQ', 1, r.average_rate) AS rate
    FROM (SELECT DISTINCT * FROM ledger_lines) AS l
    JOIN ledger_setup AS a ON a.account_number = l.account_number
    LEFT JOIN ledger_setup AS r
        ON r.period_month = l.period_month AND r.from_subsidiary = subsidiary AND r.to_subsidiary = 'HQ'
    WHERE NOT is_deleted AND l.period_month IS NOT NULL AND l.account_number BETWEEN '5000' AND '6999'
), totals AS (
    SELECT department_id, period_month, budget_category,
        year(period_month + INTERVAL 11 MONTH)::INT AS fiscal_year,
        quarter(period_month - INTERVAL 1 MONTH)::INT AS fiscal_quarter,
        round(coalesce(sum(amount * rate) FILTER (category IS NULL), 0), 2) AS actual_amount,
        coalesce(sum(amount) FILTER (category = budget_category), 0) AS budget_amount,
        count(*) FILTER (category IS NULL AND rate IS NULL) AS unconverted_lines
    FROM used, (SELECT DISTINCT category AS budget_category FROM used WHERE category IS NOT NULL)
    GROUP BY department_id, period_month, budget_category
)
SELECT t.department_id, t.period_month, budget_category,
    coalesce(if(d.parent_department_id IS NULL, d.record_name, p.record_name),
        'zNeed Accounting Reclass') AS parent_department_name,
    fiscal_year, fiscal_quarter, actual_amount, budget_amount,
    actual_amount - budget_amount AS variance,
    sum(variance) OVER (
        PARTITION BY t.department_id, budget_category, fiscal_year ORDER BY t.period_month
    ) AS ytd_variance,
    unconverted_lines
FROM totals AS t
LEFT JOIN ledger_setup AS d ON d.department_id = t.department_id
LEFT JOIN ledger_setup AS p ON p.department_id = d.parent_department_id
