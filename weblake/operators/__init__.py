"""DataFrame-to-DataFrame operators: cleaning, enrichment, metrics, quality, alarms and analytics."""
