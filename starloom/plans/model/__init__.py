"""The star schema: full builds, incremental merges, repairs and restatement."""
