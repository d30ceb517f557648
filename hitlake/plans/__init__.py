"""Plans: the reports, the ingest pipeline and the audits, composed from operators."""
