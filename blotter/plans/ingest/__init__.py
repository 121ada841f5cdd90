"""Jobs that ingest incidents and boundaries into the prepared table and export data from it."""
