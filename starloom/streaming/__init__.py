"""The warehouse's jobs as Structured Streaming queries.

No job uses a watermark: events can arrive days late or be redelivered weeks later, and late data must not be dropped.
Progress and state are stored in the warehouse's ``_streams`` folder, so a job can resume on any executors.
"""
