WITH RECURSIVE chains AS (
    SELECT account_id, account_id AS merged_account_id, 0 AS hops, is_deleted
    FROM crm_accounts WHERE master_record_id IS NULL
    UNION ALL
    SELECT crm_accounts.account_id, merged_account_id, hops + 1, crm_accounts.is_deleted
    FROM chains JOIN crm_accounts ON master_record_id = chains.account_id
)
SELECT account_id, merged_account_id, hops, hops > 0 AS is_merged,
    if(is_deleted AND hops = 0, '-1', merged_account_id) AS dim_account_id
FROM chains
