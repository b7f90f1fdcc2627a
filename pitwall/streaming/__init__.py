"""Structured Streaming jobs over the three topics: drain-and-stop runs that resume
from a checkpoint, the replay-safe warehouse loader and the first-seen ledger."""
