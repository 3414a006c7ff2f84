"""caudal: personal-finance ledger, knowledge-base and conversation-log analytics on Spark.

Modules:

* ``caudal.functions``  column expressions (text folding, ledger rules, formulas, parsing)
* ``caudal.operators``  DataFrame-to-DataFrame operators, one family per module
* ``caudal.sources``    readers of the raw tables and files, and writers of snapshots
* ``caudal.plans``      jobs that read a folder of tables, run operators and write results
* ``caudal.streaming``  Structured Streaming versions of the views kept current
"""

__version__ = "0.1.0"
