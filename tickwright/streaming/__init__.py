"""Structured Streaming forms of the load and the staging deduplication.

Landing files arrive in a folder; each stream reads them with the file
source (its checkpoint remembers which files were processed) and writes
through ``foreachBatch`` into versioned tables.  Every commit records the
micro-batch id, so a batch replayed after a restart is recognised and
skipped: each micro-batch is committed once.
"""
