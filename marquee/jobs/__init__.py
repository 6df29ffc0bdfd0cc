"""Batch jobs. Each takes a session, an input folder and an output folder, and returns its main result.

If no output folder is given, a job writes to a new one under ``spark.checkpoint.dir``. Rerunning with the
same output folder overwrites or resumes the previous run.
"""
