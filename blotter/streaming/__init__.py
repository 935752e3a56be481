"""Structured Streaming jobs: raw ingest, fact load and monthly counts as reports arrive.

Each job reads report files as a file stream with the declared schema and handles every
micro-batch in `foreachBatch` with the same code as the batch loads, after checking the columns of
its files. A report counts through its earliest-ingested version, in whatever order files arrive. A batch's
writes go to folders named after its batch id and are computed against the tables without those
folders, so when a restarted query replays the last uncommitted batch it rewrites exactly the
same rows: nothing is lost or repeated. Progress lives in the checkpoint folder, which must be
on storage shared by the cluster.

There is no watermark: a report may land years after it happened, or be re-sent years later,
and must still count once in its month of occurrence, so nothing may be dropped as late. The
"seen before" check therefore reads the stored tables (the fact, the raw history), or, for a fact load
with keyed state, a small state entry that every report keeps for good.
"""
