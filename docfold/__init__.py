"""docfold: relational tables to continuously updated nested documents, on Spark.

Operators are plain DataFrame functions (``docfold.operators``), with sources
(``docfold.sources``), targets (``docfold.sinks``), streaming forms
(``docfold.streaming``) and the mail-tracking application that wires them
together (``docfold.plans``).
"""

__version__ = "0.1.0"
