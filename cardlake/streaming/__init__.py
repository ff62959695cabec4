"""Structured Streaming jobs: transaction ingest, redelivery removal,
running monthly spend, bill upserts and customer-edit upserts."""
