"""Read-only checks and control totals for monitoring the conversion."""
