"""End-to-end jobs. Each takes ``(spark, folder)``, reads the tables it needs
from ``folder``, runs the operators with their documented defaults and returns
the result as a DataFrame. Jobs that publish a report or a table write it below
the shared work folder (``spark.checkpoint.dir``) and return what was written."""
