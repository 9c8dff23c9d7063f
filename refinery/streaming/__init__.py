"""Structured Streaming jobs: incremental bronze appends, first-arrival silver
orders, latest-wins customer upserts, daily revenue and an incrementally
maintained gold summary.

Every job runs with a checkpoint folder, so a stopped job restarts where it
left off; ``Trigger.AvailableNow`` processes what has landed and stops, which
suits scheduled runs as well as tests."""
