"""Data quality reports on issues in staging and their downstream impact."""
