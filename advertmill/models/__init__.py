"""Models that impute missing advert salaries and roles."""
