"""Cross-layer pipelines and audits of their output."""
