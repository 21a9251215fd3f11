"""Structured Streaming jobs over the landing area.

Each job streams the *arrival of files* (the ``binaryFile`` source, content
pruned) and, in ``foreachBatch``, loads and routes exactly the files of that
micro-batch with the batch operators. State lives in tables of a
``TableStore`` and every write is keyed by the micro-batch id, so a replayed
batch rewrites what it wrote before. The stream checkpoint records which
files were taken, so a restart resumes after the last committed batch. There
is no watermark: late files and late contacts are always taken.
"""
