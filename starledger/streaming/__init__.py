"""Streaming jobs that incrementally update tables as sales arrive.

No job uses a watermark, because late-arriving sales must always be counted. State is kept in the
output tables rather than in executor state stores, and each micro-batch runs the same code as the
batch job of the same name.
"""
