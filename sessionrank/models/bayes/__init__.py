"""Bernoulli naive Bayes with one class per clicked item.

With millions of classes the model does not fit on one machine, so it is stored as a table of counts.
Fitting is a grouped count, updating is a sum, and scoring is a join.
"""
