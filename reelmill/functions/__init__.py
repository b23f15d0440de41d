"""Column expressions and helpers for parsing ids, timestamps, payloads, text and vectors."""
