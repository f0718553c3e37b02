"""Statistical models fitted to case data."""
