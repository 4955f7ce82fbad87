"""Structured Streaming jobs: collision relay and index, booking landing
and live usage shares.  Every query keeps a checkpoint in the shared
checkpoint folder and resumes from it after a stop."""
