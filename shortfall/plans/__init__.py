"""Whole runs built from the operators, and one job per published report."""
