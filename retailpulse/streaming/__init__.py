"""Structured Streaming loads that keep the order and shipment tables current from their feeds."""
