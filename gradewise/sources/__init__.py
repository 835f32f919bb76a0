"""Sources and sinks: declared-schema table reads, workbook ingest, CSV export,
rating-file ingest with quarantine, and versioned upsert tables."""
