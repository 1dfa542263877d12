"""Streaming jobs that incrementally update warehouse tables.

Late data must never be dropped, so watermarks cannot be used to evict state. Jobs keep their
history in warehouse tables instead, partitioned so that a batch reads only the affected partitions;
the state store holds at most one small row per account. Every table records the last micro-batch
applied to it, so a batch that is replayed after a restart is applied exactly once.
"""
