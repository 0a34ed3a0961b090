"""vacancyscope: Spark jobs for collections of academic job adverts.

The library turns saved advert pages into a typed listings table, normalises
multi-currency salary text to annual GBP, compares and merges listings
snapshots, classifies adverts by title stems and reports yearly demand,
employers, posting histograms and salary statistics.

Every operator is a function from DataFrames to DataFrames built from Spark's
own relational and higher-order functions, so Catalyst can prune, push down
and fuse them and the work spreads over a cluster.
"""

from vacancyscope.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
