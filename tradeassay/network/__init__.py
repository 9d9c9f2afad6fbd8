"""The graph of vendors that invoice the same goods: rings, clusters and exposure."""
