"""Streaming jobs that update tables incrementally as files arrive.

Late rows must never be dropped, so watermarks cannot be used to evict state. The jobs therefore
keep their state in the target tables instead of a state store: each micro-batch is aggregated and
merged into the affected week partitions, so its cost does not grow with table history.
"""
