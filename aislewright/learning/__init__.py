"""Models that impute missing catalogue values or validate hard-coded rules against the data."""
