"""Generation, partitioning, sorting and sort validation of fixed-length binary records.

Keys and values compare as unsigned bytes.
"""
