"""The analytics jobs: each module holds DataFrame functions and ``*_job`` entry points.

A ``*_job(spark, tables_dir, ...)`` reads the raw tables it needs from
``tables_dir``, writes the tables it owns under the session's shared folder
(:func:`larder.session.dataset_root`) and returns its result as a DataFrame.
"""
