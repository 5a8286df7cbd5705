"""Query plan patterns that keep work evenly distributed under key skew."""
