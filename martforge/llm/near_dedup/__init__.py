"""Near-duplicate document clustering using bottom-k MinHash sketches and exact Jaccard similarity."""
