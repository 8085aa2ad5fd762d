"""Machine learning on landing tables, as Spark DataFrame jobs.

Raw text lines land in tables; the jobs in this package parse and validate
them, prepare features, split data repeatably, fit and apply linear and
logistic regression, naive Bayes, decision trees, random forests and
k-means, and mine frequent item sets and association rules.  Every result
(predictions, parameters, metrics, rejected lines) comes back as an
ordinary DataFrame.

Layout:

* ``functions`` - column expressions (number and token parsing, vectors,
  repeatable split hashes).  They stay inside Spark's code generation.
* ``sources`` - readers for the landing formats and for saved models, and
  writers for staged text and LIBSVM folders.
* ``operators`` - DataFrame-in, DataFrame-out building blocks: features,
  vocabulary, estimators, pattern mining, metrics, sketches.
* ``plans`` - the end-to-end jobs over a folder of landing tables.
* ``streaming`` - Structured Streaming versions of the ingest and scoring
  jobs.
"""

__version__ = "0.1.0"
