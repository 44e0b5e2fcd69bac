"""Jobs: each reads the source tables of a data folder and returns its result DataFrame.

Every job function takes ``(spark, data_dir)``; jobs that publish tables write
them under a fresh run folder of the session's checkpoint root (or an explicit
``out_dir``) and return the table they wrote.
"""
