"""Idempotent batch jobs that keep stored tables and topics up to date."""
