"""Input readers and storage for intermediate stages and results."""
