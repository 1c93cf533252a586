"""Models that impute missing catalogue values, cluster products and rank likely data entry errors."""
