"""Streaming and incremental jobs over arriving aligner output and reads."""
