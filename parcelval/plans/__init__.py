"""Job definitions. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that publish output also take ``out``, the output directory, which defaults to a new directory
in the workspace.
"""
