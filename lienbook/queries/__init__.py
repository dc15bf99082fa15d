"""Built-in queries. Each takes a SparkSession and a folder and returns a DataFrame.

The folder contains staged tables. Queries that do not need the raw rows also accept a warehouse folder.

Queries set the study's cohorts and time windows and otherwise only compose operators and jobs. Those that write data
use a new scratch folder and report on what they read back; to keep the output, call the job in :mod:`lienbook.plans`
with your own output folder. The ``sql`` folder contains plain SQL equivalents of most queries.
"""
