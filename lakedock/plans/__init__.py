"""Write jobs: file ingestion, row publishing and table maintenance."""
