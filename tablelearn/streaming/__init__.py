"""Structured Streaming jobs over landing folders.

Each job reads a folder where landing files arrive, processes micro-batches
with ``foreachBatch`` and keeps its progress in a checkpoint folder, so it
can be stopped and restarted any number of times.  Every micro-batch
writes its output to a folder named after the batch id, replacing
whatever a failed earlier attempt of the same batch left there; a batch
replayed after a restart therefore never applies twice.
"""
