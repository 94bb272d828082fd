"""Structured Streaming jobs: daily revenue, the stock ledger and checkout."""
