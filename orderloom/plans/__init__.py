"""Warehouse jobs for setup, loading, modelling, testing and maintenance."""
