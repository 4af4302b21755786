"""PII detection, masking and erasure."""
