"""Language identification using sparse, calibrated logistic regression on character n-grams."""
