"""The jobs: ingestion, gold refresh, delivery history, reports, analytics and models."""
