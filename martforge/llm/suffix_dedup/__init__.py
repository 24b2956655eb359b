"""Remove all long repeated byte strings from a corpus using a distributed sparse suffix array."""
