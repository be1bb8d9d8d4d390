"""Jobs that modify stored data, from a single extract to a full pipeline run."""
