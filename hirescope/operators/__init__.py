"""DataFrame-to-DataFrame steps of the ingest, refine and publish jobs."""
