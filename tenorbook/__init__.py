"""Loan-book analytics on Apache Spark.

``functions``  column expressions for dates, amounts, text and ledger business rules
``sources``    readers and writers for tables, CSV exports and databases
``operators``  DataFrame-to-DataFrame transformations
``reports``    text, HTML and templated reports on any table
``models``     prediction and forecasting models
``jobs``       restartable batch jobs that keep stored tables up to date
``streaming``  streaming jobs that keep the loan book up to date
``plans``      predefined entry points that run each of the above on a directory of tables
"""

__version__ = "0.1.0"
