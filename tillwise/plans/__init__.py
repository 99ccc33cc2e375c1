"""Batch jobs, with one package per subject area.

Every job is a function ``(spark, data_dir, ...)`` that returns its result as a DataFrame. Jobs that
persist output take an ``output_dir``; without one they write to scratch space. The ``.sql`` files next
to the jobs are independent reference implementations used by the tests.
"""
