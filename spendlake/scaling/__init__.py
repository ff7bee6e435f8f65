"""Skew-tolerant joins, window functions, ranking, quantiles and connected components."""
