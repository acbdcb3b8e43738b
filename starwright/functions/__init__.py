"""Scalar column functions and the calendar generator."""
