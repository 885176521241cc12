"""Rain time series, inexact time joins to trips, and analysis of rain's effect on demand."""
