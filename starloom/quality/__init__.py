"""Data quality: rules, standard checks, validation with quarantine, audits and deduplication."""
