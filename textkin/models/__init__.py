"""Models trained on the vectors, judgments and run records."""
