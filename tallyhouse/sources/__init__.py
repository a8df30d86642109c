"""Sources: CSV extracts, the operational database, the JSON API and the
multi-source ingest that lands each of them separately."""
