"""Continuously maintained aggregates over orders and web sessions."""
