"""Samples, estimates and models of trip duration and demand."""
