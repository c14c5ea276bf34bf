"""Data sources and sinks: typed deliveries, CSV files, the warehouse and databases."""
