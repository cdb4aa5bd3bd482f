"""DataFrame-to-DataFrame building blocks of the similarity search."""
