"""DataFrame-to-DataFrame operators of the forum analysis."""
