"""Demand models: the random forest, the seasonal baseline and challenger models."""
