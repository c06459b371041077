"""Data sources and sinks: landing files, stored tables, snapshots and scratch space."""
