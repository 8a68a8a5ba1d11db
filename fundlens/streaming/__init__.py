"""Structured Streaming jobs over the provider feed and the delivered files.

Provider messages can arrive days late or be duplicated, and none may be dropped. Jobs therefore set
no watermark, and their results are independent of arrival order, micro-batch boundaries and
restarts.

Each job is a single query. Jobs with idempotent table updates are stateless. The others track seen
rows in one streaming aggregation backed by RocksDB, where partial aggregation collapses duplicates
within each task before the shuffle.
"""
