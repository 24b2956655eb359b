"""Daily revenue time series and forecasts.

Only the aggregation of sales to one value per series and day scales with data volume. Series
length is bounded by the calendar (about 4,000 days), so each series is fitted in a single
task, in parallel with the others.
"""
