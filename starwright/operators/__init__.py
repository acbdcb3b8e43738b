"""Reusable DataFrame operators: relational, dimensional, fact and quality."""
