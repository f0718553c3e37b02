"""Case list ingestion and cleaning."""
