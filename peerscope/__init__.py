"""peerscope: rank, score and compare entities against their peers on Spark.

The library turns landed per-season stat tables into cleaned rows, peer-group
percentiles, weighted role scores, nearest comparables, shortlists and a star
schema. Every operator is a ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst plans the work and it runs unchanged from a laptop to
a cluster. Football recruitment is the shipped preset (``peerscope.preset``).
"""

__all__ = ["preset"]
