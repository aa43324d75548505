"""Scorers: baselines, naive Bayes, the facet regression and the sequence models."""
