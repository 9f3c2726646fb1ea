"""Read-only data quality audits of the feed, the job runs and the project table."""
