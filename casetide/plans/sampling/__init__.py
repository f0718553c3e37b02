"""Case-level sampling and data releases."""
