"""Web archives: deduplicated WARC files with a two-level capture index."""
