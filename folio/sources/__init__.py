"""Readers for the catalogue's sources and bronze layer."""
