"""Tree leaves as categorical fields, a factorization machine over them and a deep part.

1. A boosted-tree model fitted on training rows maps every sample to one leaf per
   tree (``leaves``: N integers).
2. Each tree becomes a one-hot field; a factorization machine learns a weight and a
   factor vector per leaf.
3. A perceptron reads each sample's concatenated leaf factor vectors (the FM's
   embeddings): the deep part.
4. A logistic regression combines the two logits. It is fitted on training users held
   out from steps 2 and 3, so it learns how far to trust each part on unseen users.

The stages are fitted one after another, where the original method trains them
jointly. The embedding table has one row per (tree, leaf): its size is bounded by the
model (trees x leaves x factor size), not by the data, which is why it may be shipped
to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import user_bucket
from churnlens.models.gbdt import CATEGORY_COLUMNS, GbdtParams, gbdt_pipeline, labelled, room_for_categories, score_users
from churnlens.models.leaf_factors import fit_leaf_factors

LEAF_TREES = GbdtParams(max_iter=50, max_depth=3)


def fit_leaf_model(train: DataFrame, numeric: Sequence[str], categories: Sequence[str] = CATEGORY_COLUMNS,
                   params: GbdtParams = LEAF_TREES) -> PipelineModel:
    """Boosted trees whose output includes each row's leaf index per tree."""
    rows = labelled(train)
    params = room_for_categories(rows, categories, params)
    return gbdt_pipeline(numeric, categories, params, leaf_col="_leaf_vector").fit(rows)


def gbdt_leaf_features(leaf_model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``leaves``: the leaf reached in tree 1..N, in tree order."""
    out = leaf_model.transform(rows)
    keep = [c for c in rows.columns]
    return out.select(*keep, vector_to_array("_leaf_vector").cast("array<int>").alias("leaves"))


@dataclass
class LeafDeepFm:
    """The fitted parts: one-hot fields + FM, the deep perceptron and the combiner."""

    n_trees: int
    fm: PipelineModel
    deep: PipelineModel
    combiner: PipelineModel
    embeddings: np.ndarray  # (sum of field sizes) x factor size
    offsets: np.ndarray     # first one-hot position of each tree's field
    sizes: np.ndarray       # one-hot size of each tree's field

    @classmethod
    def of(cls, fm: PipelineModel, deep: PipelineModel | None, combiner: PipelineModel | None) -> "LeafDeepFm":
        """The model of these parts; its fields and embeddings are those of the factorization machine."""
        sizes = np.array(fm.stages[0].categorySizes) + 1  # +1: the bucket for unseen leaves
        offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        return cls(len(sizes), fm, deep, combiner, fm.stages[-1].factors.toArray(), offsets, sizes)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``leaves``) plus ``probability``, as other fitted models give it."""
        embed = _embedding_udf(rows.sparkSession, self.embeddings, self.offsets, self.sizes)
        return self.combiner.transform(_two_logits(self, rows, embed))

    @classmethod
    def load(cls, folder: str) -> "LeafDeepFm":
        return cls.of(*[PipelineModel.load(f"{folder}/{part}") for part in ("fm", "deep", "combiner")])

    def save(self, folder: str) -> None:
        self.fm.write().overwrite().save(f"{folder}/fm")
        self.deep.write().overwrite().save(f"{folder}/deep")
        self.combiner.write().overwrite().save(f"{folder}/combiner")


def _leaf_columns(n_trees: int) -> list[str]:
    return [f"_leaf_{t}" for t in range(n_trees)]


def _with_leaf_columns(rows: DataFrame, n_trees: int) -> DataFrame:
    return rows.withColumns({c: F.col("leaves")[t].cast("double") for t, c in enumerate(_leaf_columns(n_trees))})


def _embedding_udf(spark: SparkSession, embeddings: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
    table = spark.sparkContext.broadcast((embeddings, offsets, sizes))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def concat_embeddings(leaves: pd.Series) -> pd.Series:
        emb, off, size = table.value
        idx = np.stack(leaves.to_numpy())
        # A leaf unseen when the fields were indexed falls into the field's last slot.
        idx = np.minimum(idx, size[None, :] - 1) + off[None, :]
        return pd.Series(list(emb[idx].reshape(len(leaves), -1)))

    return concat_embeddings


def _logit(p):
    eps = 1e-9
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return F.log(q / (F.lit(1.0) - q))


def _two_logits(model: "LeafDeepFm", rows: DataFrame, embed) -> DataFrame:
    fm_scored = model.fm.transform(_with_leaf_columns(rows, model.n_trees))
    with_fm = fm_scored.withColumn("fm_logit", _logit(vector_to_array("probability")[1])).select(
        *rows.columns, "fm_logit")
    deep_in = with_fm.withColumn("_emb", array_to_vector(embed(F.col("leaves"))))
    deep_scored = model.deep.transform(deep_in)
    return deep_scored.withColumn("deep_logit", _logit(vector_to_array("probability")[1])).select(
        *rows.columns, "fm_logit", "deep_logit")


def fit_deep_fm(train_leaves: DataFrame, factor_size: int = 8, hidden: Sequence[int] = (32,),
                holdout_folds: int = 5, seed: int = 5) -> LeafDeepFm:
    """Fit FM and deep part on most training users, the combiner on the rest.

    ``train_leaves`` holds labelled training rows with ``leaves``. Users are split by a
    salted hash of their id, so all samples of one user fall on the same side.
    """
    # Every part below reads the leaves again, so the trees are run once.
    rows = labelled(train_leaves).select("user_id", "label", "leaves").persist()
    try:
        return _fit_parts(rows, factor_size, hidden, holdout_folds, seed)
    finally:
        rows.unpersist()


def _fit_parts(rows: DataFrame, factor_size: int, hidden: Sequence[int], holdout_folds: int, seed: int) -> LeafDeepFm:
    spark = rows.sparkSession
    n_trees = len(rows.select("leaves").first()["leaves"])
    held_out = (user_bucket("user_id", "combiner") % holdout_folds) == 0
    first, second = rows.filter(~held_out), rows.filter(held_out)
    if second.isEmpty():
        raise ValueError("no training user is held out for the combiner; add users or lower holdout_folds")

    leaf_cols = _leaf_columns(n_trees)
    onehot = OneHotEncoder(inputCols=leaf_cols, outputCols=[f"{c}_oh" for c in leaf_cols],
                           dropLast=False, handleInvalid="keep").fit(_with_leaf_columns(rows, n_trees))
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in leaf_cols], outputCol="_fields")
    # Leaf fields are many sparse one-hot columns; strong regularization (chosen on the
    # validation cutoff) keeps the factors from memorising the training users.
    fm = FMClassifier(labelCol="label", featuresCol="_fields", factorSize=factor_size, stepSize=0.5,
                      maxIter=100, regParam=0.6, seed=seed)
    sizes = np.array(onehot.categorySizes) + 1  # +1: the bucket for unseen leaves
    fm_model = PipelineModel([onehot, assembler, fit_leaf_factors(first, sizes, fm)])
    partial = LeafDeepFm.of(fm_model, None, None)
    embed = _embedding_udf(spark, partial.embeddings, partial.offsets, partial.sizes)
    deep_in = first.withColumn("_emb", array_to_vector(embed(F.col("leaves"))))
    mlp = MultilayerPerceptronClassifier(labelCol="label", featuresCol="_emb", solver="l-bfgs", maxIter=40,
                                         seed=seed, layers=[n_trees * factor_size, *hidden, 2])
    deep_model = Pipeline(stages=[mlp]).fit(deep_in)

    partial.deep = deep_model
    logits = _two_logits(partial, second, embed)
    combine = Pipeline(stages=[
        VectorAssembler(inputCols=["fm_logit", "deep_logit"], outputCol="_logits"),
        LogisticRegression(labelCol="label", featuresCol="_logits")])
    partial.combiner = combine.fit(logits)
    return partial


def score_deep_fm(model: LeafDeepFm, rows: DataFrame, name: str = "leaf_deepfm") -> DataFrame:
    """(user_id, cutoff, model, score) for rows carrying ``leaves``."""
    return score_users(model, rows, name)


def fm_leaf_embeddings(model: LeafDeepFm, train_leaves: DataFrame) -> DataFrame:
    """Factor vector and linear weight of every (tree, leaf) reached by a training row."""
    spark = train_leaves.sparkSession
    fm_stage = model.fm.stages[-1]
    linear = fm_stage.linear.toArray()
    table = []
    for t in range(model.n_trees):
        for leaf in range(int(model.sizes[t]) - 1):
            pos = int(model.offsets[t]) + leaf
            table.append((t + 1, leaf, [float(x) for x in model.embeddings[pos]], float(linear[pos])))
    schema = "tree INT, leaf INT, factors ARRAY<DOUBLE>, weight DOUBLE"
    params = spark.createDataFrame(table, schema)
    reached = (train_leaves.select(F.posexplode("leaves").alias("_pos", "leaf"))
               .select((F.col("_pos") + 1).cast("int").alias("tree"), F.col("leaf").cast("int").alias("leaf"))
               .distinct())
    return reached.join(F.broadcast(params), ["tree", "leaf"]).select("tree", "leaf", "factors", "weight")
