"""Multi-step plans: the daily load and backfill, reports over stored tables, maintenance."""
