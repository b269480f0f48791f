"""Ready-made jobs: functions of a session and a folder of input tables that return their result as a DataFrame.

A job that stores tables puts them under ``output``, or in a scratch folder if that is left out. Each ``*_sql`` module
states, in DuckDB SQL, what the jobs of the module beside it return; the tests compare the two.
"""
