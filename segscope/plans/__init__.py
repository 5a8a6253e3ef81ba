"""Named analyses over stored tables, and the jobs that write reports.

Every analysis here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with their declared schemas, and returns a lazy DataFrame.
The writing jobs live in ``segscope.plans.jobs``.
"""
