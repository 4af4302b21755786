"""Sales marts: accounts, the deal fact table, forecast history, targets and management reports."""
