"""Incremental loads that avoid a full reload: upserts, merges, backfills and history tracking."""
