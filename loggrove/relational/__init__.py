"""Skew-resistant joins, window functions and sampling."""
