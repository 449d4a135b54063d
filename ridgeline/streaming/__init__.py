"""Structured Streaming jobs: topic sources, fan-out to stores, live counts,
flight message loading and landed-file ingestion.

Every job takes its trigger as an argument: ``{"availableNow": True}`` drains
what is available and stops (used for backfills and tests), while
``{"processingTime": "60 seconds"}`` keeps a deployed job refreshing every
minute. Progress lives in the checkpoint folder, so a restarted job resumes
after the last committed micro-batch.
"""
