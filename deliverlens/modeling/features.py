"""The low-review model frame and its preprocessing: z-scored numbers and one-hot text levels.

Fitting only gathers small statistics to the driver -- ten means and deviations and the level
counts of four text features (regions, route labels, categories) -- and turns them into column
expressions and small lookup tables, so transforming a frame of any size stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_FEATURES = [
    "delivery_days", "delay_days", "promised_days", "items_count", "sellers_count",
    "item_revenue", "freight_revenue", "freight_ratio", "payment_value", "payment_installments",
]
TEXT_FEATURES = ["customer_state", "seller_state", "same_state", "primary_category"]
FEATURES = NUMERIC_FEATURES + TEXT_FEATURES

RARE_LEVEL_MIN_ROWS = 20
INFREQUENT = "infrequent"
FEATURES_COL = "features"


def model_frame(mart: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivered orders with a review score, their fourteen features and a 0/1 low-review label, and the mart's
    columns ``keep``."""
    return model_inputs(mart.where(F.col("delivered_flag") & F.col("review_score").isNotNull()), FEATURES, keep)


def model_inputs(orders: DataFrame, needed: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """All fourteen features of mart rows, with the low-review flag as ``label``.

    ``freight_ratio`` is freight over item revenue (missing when revenue is 0); the route becomes
    the text 'same_state' / 'cross_state' / 'unknown'.  Rows that miss one of the ``needed`` features, or
    have it infinite, are dropped, so orders without items or payments drop out.
    """
    rows = orders.select(
        "order_id", *keep,
        *[F.col(c) for c in NUMERIC_FEATURES if c != "freight_ratio"],
        F.when(F.col("item_revenue") != 0,
               F.col("freight_revenue") / F.col("item_revenue")).alias("freight_ratio"),
        "customer_state", "seller_state",
        F.when(F.col("same_state"), F.lit("same_state"))
        .when(~F.col("same_state"), F.lit("cross_state"))
        .otherwise(F.lit("unknown")).alias("same_state"),
        "primary_category",
        F.col("low_review_flag").cast("int").alias("label"),
    )
    finite = [
        F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        & (F.abs(F.col(c).cast("double")) < F.lit(float("inf")))
        for c in NUMERIC_FEATURES if c in needed
    ] + [F.col(c).isNotNull() for c in TEXT_FEATURES if c in needed]
    complete = finite[0]
    for cond in finite[1:]:
        complete = complete & cond
    return rows.where(complete).select(
        "order_id",
        *[F.col(c).cast("double").alias(c) for c in ("delivery_days", "delay_days", "promised_days")],
        F.col("items_count").cast("bigint").alias("items_count"),
        F.col("sellers_count").cast("bigint").alias("sellers_count"),
        *[F.col(c).cast("double").alias(c) for c in (
            "item_revenue", "freight_revenue", "freight_ratio", "payment_value")],
        F.col("payment_installments").cast("int").alias("payment_installments"),
        *TEXT_FEATURES, "label", *keep,
    )


def scaling_stats(train: DataFrame, numeric: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per numeric feature: mean and population standard deviation (1.0 when it is 0)."""
    row = train.agg(*[
        expr
        for c in numeric
        for expr in (F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                     F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std"))
    ])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__std").alias("std"))
        for c in numeric
    ])).alias("s")).select("s.*")
    return stacked.select(
        "feature", "mean",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    )


def level_counts(train: DataFrame, min_rows: int = RARE_LEVEL_MIN_ROWS) -> DataFrame:
    """Per text feature and level: training rows and the column it encodes to -- the level
    itself, or 'infrequent' (one shared column per feature) when seen fewer than ``min_rows``
    times."""
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level"))
        for c in TEXT_FEATURES
    ])).alias("s")).select("s.*")
    return (
        stacked.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("encoded_as", F.when(F.col("rows") >= min_rows, F.col("level"))
                    .otherwise(F.lit(INFREQUENT)))
    )


@dataclass
class Preprocessor:
    """Fitted scaling and encoding; ``transform`` adds the assembled ``features`` vector."""

    means: dict[str, float]
    scales: dict[str, float]
    columns: dict[str, list[str]]          # encoded columns per text feature, in order
    rare: dict[str, list[str]] = field(default_factory=dict)

    @property
    def numeric(self) -> list[str]:
        """The numeric features it was fitted on, in order."""
        return [c for c in NUMERIC_FEATURES if c in self.means]

    def terms(self) -> list[str]:
        return self.numeric + [
            f"{f}={v}" for f in TEXT_FEATURES for v in self.columns[f]]

    def scaled(self) -> list[Column]:
        """The numeric inputs."""
        return [(F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.scales[c]) for c in self.numeric]

    def with_level_values(self, df: DataFrame, values: dict[str, list], name: str) -> DataFrame:
        """``df`` with a column ``name`` + feature per text feature: of ``values[feature]``, which has one value per encoded
        column, that of the row's level.  Rare levels share the 'infrequent' column; unseen ones give null.

        The levels are joined as a table, which Spark broadcasts while it is small, so their number has no limit.
        """
        for feature in TEXT_FEATURES:
            columns, rare = self.columns[feature], self.rare.get(feature, [])
            known = {level: value for level, value in zip(columns, values[feature], strict=True)
                     if level != INFREQUENT or not rare}
            known |= dict.fromkeys(rare, values[feature][-1] if rare else None)
            table = df.sparkSession.createDataFrame(pa.table({
                "_level": pa.array(list(known), pa.string()), f"{name}{feature}": pa.array(list(known.values()), pa.float64())}))
            df = df.join(table, F.col(feature).cast("string") == F.col("_level"), "left").drop("_level")
        return df

    def indexed(self, df: DataFrame) -> DataFrame:
        """``df`` with the position of the row's level per text feature, which ``input_columns`` reads."""
        return self.with_level_values(df, {f: list(range(len(self.columns[f]))) for f in TEXT_FEATURES}, "_idx_")

    def input_columns(self) -> list[Column]:
        """The model inputs as column expressions over ``indexed(df)``, in ``terms()`` order."""
        onehot = [
            F.coalesce((F.col(f"_idx_{f}") == F.lit(i)).cast("double"), F.lit(0.0))
            for f in TEXT_FEATURES for i in range(len(self.columns[f]))
        ]
        return self.scaled() + onehot

    def transform(self, df: DataFrame) -> DataFrame:
        inputs = self.input_columns()
        names = [f"_x{i}" for i in range(len(inputs))]
        wide = self.indexed(df).select("*", *[c.alias(n) for c, n in zip(inputs, names)])
        assembled = VectorAssembler(inputCols=names, outputCol=FEATURES_COL).transform(wide)
        return assembled.drop(*names, *[f"_idx_{f}" for f in TEXT_FEATURES])


def fit_preprocessor(train: DataFrame, min_rows: int = RARE_LEVEL_MIN_ROWS,
                     numeric: list[str] = NUMERIC_FEATURES) -> Preprocessor:
    """Fit scaling and encoding on ``train``.  The means, the deviations and the level counts reach the driver, about as
    many values as the model has coefficients."""
    stats = scaling_stats(train, numeric).collect()
    levels = level_counts(train, min_rows).collect()
    columns: dict[str, list[str]] = {f: [] for f in TEXT_FEATURES}
    rare: dict[str, list[str]] = {f: [] for f in TEXT_FEATURES}
    for row in levels:
        if row["encoded_as"] == INFREQUENT and row["rows"] < min_rows:
            rare[row["feature"]].append(row["level"])
        else:
            columns[row["feature"]].append(row["level"])
    for f in TEXT_FEATURES:
        columns[f] = sorted(columns[f]) + ([INFREQUENT] if rare[f] else [])
        rare[f] = sorted(rare[f])
    return Preprocessor(
        means={r["feature"]: float(r["mean"]) for r in stats},
        scales={r["feature"]: float(r["scale"]) for r in stats},
        columns=columns, rare=rare,
    )


def balanced_weights(train: DataFrame) -> DataFrame:
    """Per label: training rows and the weight n / (2 x rows of that label)."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("train_rows"))
    # The counts table has one row per label, so a window over all of it is tiny.
    total = F.sum("train_rows").over(Window.partitionBy())
    return counts.select(
        "label", "train_rows", (total / (F.lit(2.0) * F.col("train_rows"))).alias("weight"),
    ).orderBy("label")


def with_weights(train: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach each row's class weight.  There is one weight per label, so they become an expression
    and the rows are not shuffled on their label."""
    weight = F.lit(None).cast("double")
    for row in weights.collect():
        weight = F.when(F.col("label") == row["label"], F.lit(row["weight"])).otherwise(weight)
    return train.withColumn("weight", weight)
