"""Parsing of raw trip and rain gauge feeds: headerless text with ragged and malformed rows."""
