"""Readers for stored tables and message topics."""
