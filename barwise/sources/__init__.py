"""Readers for stored and landed tables, decoders, and key-preserving merges."""
