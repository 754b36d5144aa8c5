"""Structured Streaming path of the event feed: silver stream table, alerts,
hourly KPIs, the unified batch-and-stream view and feed lateness."""
