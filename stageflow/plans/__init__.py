"""The load jobs, from raw sheets and bucket listings to the KPI table."""
