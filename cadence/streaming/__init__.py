"""The cadence metrics over a stream of commit files, with checkpoints and replay-safe state."""
