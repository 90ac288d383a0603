"""The marketplace jobs.

Each module holds DataFrame-to-DataFrame transforms plus ``*_job(spark, base)``
entry points that read the feeds under ``base`` and return the job's result.
"""
