"""Named jobs: each reads the tables it needs from a data folder and returns a
DataFrame. Streaming jobs run to completion over the available input and
return their sink read back.

Where a job's result can be stated in SQL, the module defines it as a
``*_SQL`` constant (DuckDB dialect, over views named like the tables), used
by the tests as an independent statement of the expected rows.
"""
