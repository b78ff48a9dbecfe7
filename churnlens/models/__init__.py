"""MLlib models: boosted trees, hybrid networks, tree-leaf factorization models.

These fill the roles of gradient-boosting libraries and deep-learning frameworks with
Spark's own distributed learners. They differ from those libraries: MLlib trees grow
level by level without second-order or ordered boosting and do not route missing
values (the feature table is filled instead); the networks have sigmoid hidden layers
and fixed, not learned, sequence filters; the tree-leaf model is trained in stages
instead of jointly.
"""
