"""Sales dashboard datasets: filters, KPIs and one table per tab."""
