"""Reusable relational steps: the skew-safe fan-out join, ordered scans, the gap metric, reports, graphs."""
