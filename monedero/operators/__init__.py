"""Warehouse-building operators: dimensions, facts, quarantines and checks."""
