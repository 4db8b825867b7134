"""Analytics reports on data quality, demand patterns, forecast accuracy and planning."""
