"""Composite jobs: property attributes, clean transactions, hedonics and reports."""
