"""topicmix: Gaussian-mixture topic modelling of word vectors and news stories on Spark.

The package is organised by role:

* ``sources``   — readers and writers of the text exports, seed means, model files and stories.
* ``functions`` — Column-level helpers (array maths, tokenisation) that stay inside the JVM.
* ``operators`` — reusable distributed operators: mixture scoring, E-step statistics,
  skew-safe top-k, blocked pairwise comparisons and size-checked joins.
* ``plans``     — composed jobs: fitting, prediction, diagnostics, story tagging, embeddings.
* ``streaming`` — Structured Streaming versions of ingestion, scoring and tagging.
"""

__version__ = "0.1.0"
