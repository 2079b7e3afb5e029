"""DataFrame-to-DataFrame operators: ingest, staging, windows, indicators,
quality checks, upserts and type-2 history."""
