"""DataFrame operators: ingest, consolidation, analytics and data quality."""
