"""affinis: recommendation and audience analytics on Spark DataFrames.

The package is organised by layer:

* ``sources``    explicit schemas, file readers and writers, line parsers,
                 shared storage locations and table stores;
* ``functions``  column expressions (decay, weights, scores, vectors);
* ``operators``  DataFrame-in, DataFrame-out building blocks
                 (co-occurrence affinity, ranking, audiences, funnels,
                 user neighbourhoods, factorization, summaries);
* ``plans``      end-to-end jobs that read the raw tables from a folder and
                 return (and where asked, store) their result;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
