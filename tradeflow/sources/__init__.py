"""Readers for the stored tables, frame feeds and topics."""
