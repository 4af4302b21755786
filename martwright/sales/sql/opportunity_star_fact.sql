WITH deals AS (
    SELECT * FROM opportunity_versions
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1
)
SELECT opportunity_id,
    CASE WHEN accounts.account_id IS NULL THEN NULL
        WHEN lower(coalesce(sales_segment, 'smb')) IN ('smb', 'unknown') THEN 'SMB'
        WHEN sales_segment ILIKE 'mid%market' THEN 'Mid-Market'
        WHEN sales_segment ILIKE 'pubsec' THEN 'PubSec'
        ELSE array_to_string(
            [upper(word[1]) || lower(word[2:]) FOR word IN string_split(sales_segment, ' ')], ' ')
    END AS segment_name,
    md5(coalesce(segment_name, '-1')) AS segment_key, md5(coalesce(industry, '-1')) AS industry_key,
    md5(coalesce(order_type, '-1')) AS order_type_key,
    strftime(close_date, '%Y%m%d')::INT AS close_date_id,
    strftime(timezone('America/Los_Angeles', timezone('UTC', deals.system_modstamp)), '%Y%m%d')::INT
        AS modified_date_pt_id,
    net_arr,
    CASE WHEN net_arr < 5000 THEN '1 - Small (<5k)'
        WHEN net_arr < 25000 THEN '2 - Medium (5k - 25k)'
        WHEN net_arr < 100000 THEN '3 - Big (25k - 100k)'
        WHEN net_arr IS NOT NULL THEN '4 - Jumbo (>100k)' ELSE '5 - Unknown' END AS deal_size
FROM deals LEFT JOIN crm_accounts AS accounts ON accounts.account_id = deals.account_id
WHERE NOT deals.is_deleted
