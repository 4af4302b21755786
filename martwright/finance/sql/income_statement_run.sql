SELECT transaction_id, l.account_number, l.department_id, l.period_month,
    CASE WHEN l.account_number BETWEEN '4000' AND '4999' THEN '1-income'
        WHEN l.account_number BETWEEN '5000' AND '5999' THEN '2-cost of sales'
        WHEN l.account_number BETWEEN '6000' AND '6999' THEN '3-expense' END AS statement_group,
    l.account_number || ' - ' || min(a.record_name) AS unique_account_name,
    if(statement_group = '1-income', 'N/A', min(a.cost_category)) AS cost_category,
    min(d.record_name) AS department_name,
    'FY' || strftime(l.period_month + INTERVAL 11 MONTH, '%y') || '-Q'
        || quarter(l.period_month - INTERVAL 1 MONTH) AS fiscal_quarter_name,
    (round(sum(amount::DECIMAL(24, 2) * if(subsidiary = 'HQ', 1, r.average_rate)), 2)
        * if(statement_group = '1-income', -1, 1))::DECIMAL(38, 2) AS actual_amount
FROM (SELECT DISTINCT * FROM ledger_lines) AS l
JOIN ledger_setup AS a ON a.account_number = l.account_number
LEFT JOIN ledger_setup AS d ON d.department_id = l.department_id
LEFT JOIN ledger_setup AS r
    ON r.period_month = l.period_month AND r.from_subsidiary = subsidiary AND r.to_subsidiary = 'HQ'
WHERE NOT is_deleted AND budget_category IS NULL AND l.period_month IS NOT NULL
    AND statement_group IS NOT NULL AND (subsidiary = 'HQ' OR r.record_key IS NOT NULL)
GROUP BY transaction_id, l.account_number, l.department_id, l.period_month
