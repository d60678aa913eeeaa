"""Structured Streaming jobs that keep panel tables current as files arrive.

Every job reads a folder of arriving Parquet files with a declared schema,
keeps its progress in a checkpoint folder, and can be stopped and restarted at
any point: a restart resumes from the last committed batch and produces the
same final tables as one uninterrupted run.
"""
