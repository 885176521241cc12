"""Cab and driver analytics: data quality, shifts, idle time and fleet size."""
