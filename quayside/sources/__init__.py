"""Readers of the platform's tables and writers of snapshots, plans, outboxes and logs."""
