"""Finance models: fiscal calendar, general ledger, deferred revenue, receivables and cloud costs."""
