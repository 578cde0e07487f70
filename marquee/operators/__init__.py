"""DataFrame-to-DataFrame catalog operators."""
