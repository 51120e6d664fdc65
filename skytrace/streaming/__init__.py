"""Continuous ingestion of landing report files with Structured Streaming.

One file stream watches the landing tree. Each micro-batch holds whole files
(the file source never splits a file across batches), so file checks, line
numbers and headers are computed inside ``foreachBatch`` on a static
DataFrame. Every output of a batch is written under that batch's id and
replaced if the batch runs again after a failure, so with the stream's
checkpoint each file is applied exactly once.
"""
