"""Statistical model training, evaluation and scoring."""
