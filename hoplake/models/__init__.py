"""Models that impute missing values in the brewery directory and forecast workflow runs."""
