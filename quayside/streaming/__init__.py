"""Structured Streaming jobs over the log, the policy events and the keyed-store change log."""
