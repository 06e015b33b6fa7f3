"""Ready-made queries: each takes a session and a source of tables, and returns a DataFrame.

They bind the operators, models, jobs and streams to their tables and to the dates in `defaults`,
which keyword arguments override. Those that write do so in a scratch namespace and return what
they read back; to keep the tables, run the job itself or use the command line.
"""
