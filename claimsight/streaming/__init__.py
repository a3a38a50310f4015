"""Structured Streaming jobs over arriving requests and ledger rows."""
