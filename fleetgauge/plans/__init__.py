"""Query patterns that stay parallel under key skew."""
