"""Out-of-fold smoothed label-rate encoding of categorical user attributes.

A category becomes ``(k + m*p) / (r + m)``: ``k`` positives among the ``r`` permitted
training rows of that category, smoothing ``m`` and prior ``p``, the positive rate of
all permitted rows. A training row's permitted rows are the training rows of the other
folds (folds are by user, so no row, and no other sample of the same user, sees its
own label); any other row may use every training row. Unseen categories get the prior,
and NULL is a category of its own.

Scale: statistics are aggregated per (category, fold), a table whose size depends on
the number of categories only. It is materialised once and broadcast after a size
check, because a shuffle join on a column with a handful of values would send all
rows of one value to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import TRAIN_CUTOFFS
from churnlens.functions.columns import user_bucket
from churnlens.functions.sizing import broadcast_if_small
from churnlens.session import cut_lineage

APPLY_FOLD = -1


def user_fold(user_id: Column | str, folds: int, salt: str = "fold") -> Column:
    return (user_bucket(user_id, salt) % folds).cast("int")


def _permitted_stats(train: DataFrame, key: list[str], folds: int) -> DataFrame:
    """Rows and positives per key and fold key: totals minus the fold, and all (-1)."""
    per_fold = train.groupBy(*key, "_fold").agg(F.count(F.lit(1)).alias("_r"), F.sum("label").alias("_k"))
    totals = per_fold.groupBy(*key).agg(F.sum("_r").alias("_tot_r"), F.sum("_k").alias("_tot_k"))
    fold_keys = F.explode(F.array(*[F.lit(f) for f in [APPLY_FOLD] + list(range(folds))])).alias("_gfold")
    grid = totals.select(*[F.col(k).alias(f"_g_{k}") for k in key], "_tot_r", "_tot_k", fold_keys)
    cond = [F.col(f"_g_{k}").eqNullSafe(F.col(k)) for k in key] + [F.col("_gfold") == F.col("_fold")]
    joined = grid.join(per_fold, cond, "left")
    own_r = F.coalesce(F.col("_r"), F.lit(0))
    own_k = F.coalesce(F.col("_k"), F.lit(0))
    is_apply = F.col("_gfold") == APPLY_FOLD
    return joined.select(*[F.col(f"_g_{k}").alias(k) for k in key], F.col("_gfold").alias("_fold"),
                         F.when(is_apply, F.col("_tot_r")).otherwise(F.col("_tot_r") - own_r).alias("_r"),
                         F.when(is_apply, F.col("_tot_k")).otherwise(F.col("_tot_k") - own_k).alias("_k"))


def encode_categories(table: DataFrame, columns: Sequence[str] = ("segment", "nation"),
                      train_cutoffs: Sequence[int] = TRAIN_CUTOFFS, folds: int = 5,
                      smoothing: float = 10.0, salt: str = "fold") -> DataFrame:
    """``enc_<column>`` for every row of ``table`` (a feature table with labels)."""
    is_train = F.col("cutoff").isin(*train_cutoffs) & F.col("label").isNotNull()
    rows = (table.select("user_id", "cutoff", "label", *columns)
            .withColumn("_fold", user_fold("user_id", folds, salt))
            .withColumn("_key", F.when(is_train, F.col("_fold")).otherwise(F.lit(APPLY_FOLD))))
    train = rows.filter(is_train)
    # Statistics of every column and the prior in one aggregation over the training rows:
    # each row is counted once per column under (column name, value as text).
    pairs = F.explode(F.array(
        F.struct(F.lit("").alias("_attr"), F.lit(None).cast("string").alias("_cat")),
        *[F.struct(F.lit(c).alias("_attr"), F.col(c).cast("string").alias("_cat")) for c in columns])).alias("_p")
    long = train.select("label", "_fold", pairs).select("label", "_fold", "_p._attr", "_p._cat")
    stats = broadcast_if_small(cut_lineage(_permitted_stats(long, ["_attr", "_cat"], folds)))
    priors = stats.filter(F.col("_attr") == "").select(
        F.col("_fold").alias("_key"), F.try_divide(F.col("_k").cast("double"), F.col("_r").cast("double")).alias("_p"))
    out = rows.join(F.broadcast(priors), "_key", "left")
    m = F.lit(float(smoothing))
    for c in columns:
        per_value = stats.filter(F.col("_attr") == c).select(
            F.col("_cat").alias("_v"), F.col("_fold").alias("_skey"), "_r", "_k")
        cond = F.col(c).cast("string").eqNullSafe(F.col("_v")) & (F.col("_key") == F.col("_skey"))
        out = out.join(per_value, cond, "left")
        r = F.coalesce(F.col("_r"), F.lit(0)).cast("double")
        k = F.coalesce(F.col("_k"), F.lit(0)).cast("double")
        out = out.withColumn(f"enc_{c}", (k + m * F.col("_p")) / (r + m)).drop("_v", "_skey", "_r", "_k")
    return out.select("user_id", "cutoff", *[f"enc_{c}" for c in columns])


# Equivalent SQL for tests (DuckDB): needs the feature CTEs; pairs every row with its permitted rows

def _encoding_sql() -> str:
    from churnlens.operators.features import FEATURE_CTES
    return FEATURE_CTES + """,
enc_rows AS (
  SELECT user_id, cutoff, label, segment, nation,
         CAST(('0x' || substr(md5('fold:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 5 AS fold,
         (cutoff IN (14, 15, 16) AND label IS NOT NULL) AS is_train
  FROM ft
),
permitted AS (
  SELECT r.user_id, r.cutoff, r.segment AS r_segment, r.nation AS r_nation,
         t.segment, t.nation, t.label
  FROM enc_rows r JOIN enc_rows t ON t.is_train AND (NOT r.is_train OR t.fold <> r.fold)
)
SELECT user_id, cutoff,
  (coalesce(sum(label) FILTER (WHERE segment IS NOT DISTINCT FROM r_segment), 0) + 10 * avg(label))
    / (count(*) FILTER (WHERE segment IS NOT DISTINCT FROM r_segment) + 10) AS enc_segment,
  (coalesce(sum(label) FILTER (WHERE nation IS NOT DISTINCT FROM r_nation), 0) + 10 * avg(label))
    / (count(*) FILTER (WHERE nation IS NOT DISTINCT FROM r_nation) + 10) AS enc_nation
FROM permitted GROUP BY user_id, cutoff"""


OUT_OF_FOLD_RATES_SQL = _encoding_sql()
