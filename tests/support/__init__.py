"""Test data, brute-force versions of the jobs, and helpers for comparing results."""
