"""Readers and writers for tables, text exports, messages, versioned tables and saved models."""
