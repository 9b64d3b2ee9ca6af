"""DataFrame -> DataFrame operators of the ingestion and search pipeline."""
