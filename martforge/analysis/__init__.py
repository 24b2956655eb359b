"""Analyses that supplement the dashboard: customer segmentation, experiments, payments and fulfilment."""
