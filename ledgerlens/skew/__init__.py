"""Joins and window operations that stay parallel under data skew.

Sampling only determines partitioning. Every row is processed, and results do not depend on it.
"""
