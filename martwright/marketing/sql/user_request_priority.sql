WITH in_force AS (
    SELECT * FROM subscription_charges WHERE subscription_status IN ('Active', 'Cancelled')
), links AS (
    SELECT *,
        unnest(regexp_extract_all(note_text, 'crm\.example\.com/([A-Za-z0-9]{15,18})', 1)) AS link,
        coalesce(try_cast(regexp_extract(note_text, 'customer priority::([0-9]{1,2})', 1) AS INT), 1)
            AS priority
    FROM issue_notes WHERE noteable_type IN ('Issue', 'Epic')
), requests AS (
    SELECT *, if(length(link) > 15, link, link || array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ012345'[1 + list_sum([
            if(link[part + place] BETWEEN 'A' AND 'Z', 1 << place, 0) FOR place IN range(5)])::INT]
        FOR part IN [1, 6, 11]], '')) AS account_id
    FROM links
    QUALIFY row_number() OVER (
        PARTITION BY noteable_type, noteable_id, account_id ORDER BY created_at DESC, id DESC) = 1
), revenue AS (
    SELECT account_id, 12 * sum(mrr) AS arr FROM in_force
    WHERE charge_type = 'Recurring' AND effective_start_date <= DATE '2024-01-01'
        AND (effective_end_date > DATE '2024-01-01') IS NOT FALSE
    GROUP BY account_id
)
SELECT noteable_type, noteable_id, count(*) AS account_count, sum(priority)::BIGINT AS priority_sum,
    coalesce(sum(arr), 0) AS linked_arr, coalesce(sum(priority * arr), 0) AS weighted_arr
FROM requests JOIN crm_accounts USING (account_id) LEFT JOIN revenue USING (account_id)
GROUP BY ALL
