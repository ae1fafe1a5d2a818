"""End-to-end jobs that read a directory of raw inputs and return a result.

Each job is a function of ``(spark, data_dir)``. Jobs that write tables also take ``out_dir``, which
defaults to a scratch directory. No job reads the system clock: dates must be passed explicitly.

The ``.sql`` file of the same name is the job's reference implementation in plain DuckDB SQL,
written for clarity rather than for scale; the tests compare the two.
"""
