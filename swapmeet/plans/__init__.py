"""Jobs over the system's tables, grouped by domain.

Every job is a function ``(spark, inputs, ...)`` that returns a DataFrame. ``inputs`` is a folder
containing the tables, or a mapping from table name to location (see ``sources.dataset``).

Jobs that write tables take an ``output`` folder, which defaults to a new one under the cluster's
shared folder. Rerunning with the same folder safely resumes or repeats the job.

Where a job's result can be expressed in plain SQL, ``JOB.sql`` next to its module provides a slow
but simple reference implementation that the tests compare the job against.
"""
