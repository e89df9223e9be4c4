"""Structured Streaming jobs over reading deliveries and fire revisions.

Sources are folders where delivery files land; each job reads them with an
explicit schema, keeps its progress and state in a checkpoint folder, and writes
either to an exactly-once file sink (append-only outputs) or, for outputs that
change, one folder per micro-batch that a replayed batch overwrites.  Readers then
take the latest version of every key.
"""
