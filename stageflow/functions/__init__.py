"""Scalar column expressions: number parsing, rounding, rules, codes and report text."""
