"""Streaming and incremental variants of the load: progress lives in checkpoints and logs."""
