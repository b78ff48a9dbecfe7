"""churnlens: predict which newly registered users of a short-video app stay active.

Every step is a Spark DataFrame or MLlib job: raw logs are validated and rolled up per
user and day, sliding-window samples get leakage-free labels and features that treat
the registration day apart from later behaviour, boosted trees, networks and a
tree-leaf factorization model are fitted, the newest users get per-tenure models, and
everything is evaluated offline and written out.
"""

__version__ = "0.1.0"
