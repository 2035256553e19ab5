"""Reusable relational operators: ranking with ties, tallies, division, temporal joins, numbering, sketches."""
