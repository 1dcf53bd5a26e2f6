"""Structured Streaming jobs over arriving order data.

Every job keeps its progress in a checkpoint folder (offsets and operator
state), so a stopped job restarts where it left off. Results go to tables
that readers query while the stream runs; replaying a micro-batch after a
failure rewrites that batch's output instead of adding to it.
"""
