"""Pre- and post-load audits: data quality checks, reconciliation and migration sizing."""
