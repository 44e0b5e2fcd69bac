"""Column helpers and distributed quantiles shared by the operators."""
