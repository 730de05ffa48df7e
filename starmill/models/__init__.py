"""Machine learning jobs that impute missing values in the star schema or add dimensions to it."""
