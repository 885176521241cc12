"""Enrich each trip with the rainfall observed in its pickup minute."""
