"""Composed jobs: the committed table store and the ingestion run."""
