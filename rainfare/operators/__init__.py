"""Skew-resistant DataFrame operators: no task's workload depends on the size of a single group."""
