"""Project change history, derived from the updates because the upsert overwrites earlier values."""
