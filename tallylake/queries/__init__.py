"""Predefined queries that run the jobs against a directory of exported tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is never
modified; all writes go to a new lakehouse in the cluster's scratch space. If the result can be
expressed in SQL, a ``.sql`` file with the query's name is stored alongside (see :mod:`.catalog`).
"""
