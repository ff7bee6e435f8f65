"""Readers and writers for exports, the event table, the quarantine, reports and result tables."""
