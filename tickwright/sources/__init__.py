"""Readers for the warehouse tables and the lake around them."""
