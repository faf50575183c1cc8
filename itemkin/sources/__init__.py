"""Readers of raw inputs and the sinks that write outputs safely."""
