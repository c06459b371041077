"""Data quality: the quarantine gate, the check suite and diagnostics for failed checks."""
