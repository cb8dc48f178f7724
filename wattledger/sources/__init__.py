"""Readers and writers for the landing zone, data lake, warehouse tables and scratch space."""
