"""Curriculum-based source mixing, implemented with DataFrame operations only.

Each source has a weight schedule over the course of training. The integral of the schedule determines how much of
the source is sampled. Inverting the integral gives the training progress at which each document is consumed, and a
range sort on that progress gives the training order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.llm.columns import with_prefix_sums, row_as_struct, word_count
from lienbook.operators.skew import (
    SkewAwareRows,
    PrecedingSum,
    broadcast_if_small,
    number_rows,
)
from lienbook.storage.scratch import checkpoint, materialize_to_scratch

PLACEMENT_COLUMNS = ("size", "epoch", "progress", "position")


def compute_doc_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` for each row, so the text is scanned only once.

    Sizes are word counts unless ``size`` supplies another unit, such as tokens. Null or negative sizes become 0.
    Duplicate rows count as separate documents: ``row_key`` is a content hash for joining back to the input, and
    ``tag`` is a unique row ID.
    """
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    columns = [
        size.alias("size"),
        _row_hash(docs).alias("row_key"),
        F.monotonically_increasing_id().alias("tag"),
    ]
    return materialize_to_scratch(
        docs.select("doc_id", "source", *columns), "document-sizes"
    )


def assign_schedules_round_robin(
    doc_sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules to sources round-robin, with sources sorted by code point and nulls last."""
    sources = doc_sizes.select(F.isnull("source").alias("unnamed"), "source").distinct()
    ranked = number_rows(sources, sources.columns, "rank")
    choices = F.array(
        *[
            F.array(*[F.lit(float(weight)) for weight in schedule])
            for schedule in schedules
        ]
    )
    return ranked.select(
        "source",
        choices[((F.col("rank") - 1) % len(schedules)).cast("int")].alias("weights"),
    )


def plan_sources(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    *,
    budget: float | None = None,
    max_epochs: int = 3
) -> DataFrame:
    """Compute each source's ``source_size``, ``weights`` and ``target`` size in the mix.

    ``schedules`` has one row per ``source`` (null is a valid source). Its ``weights`` are evenly spaced from the start
    to the end of training and linearly interpolated. A single value is a constant weight, and null or negative values
    become 0. Sources without a schedule are not sampled. If a source has several schedules, the greatest is used.

    The ``budget`` (default: the corpus size) is allocated in proportion to the schedule integrals. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed among the other sources.
    """
    weights = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    weights = F.when(F.size(weights) == 1, F.concat(weights, weights)).when(
        F.size(weights) > 1, weights
    )
    source_weights = schedules.groupBy(F.col("source").alias("scheduled")).agg(
        F.max(weights).alias("weights")
    )
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, F.col("source").eqNullSafe(F.col("scheduled")), "left")
        .select(
            "source",
            "source_size",
            F.coalesce("weights", F.array(F.lit(0.0), F.lit(0.0))).alias("weights"),
        )
        .withColumn("integrals", _integrals(F.col("weights")))
        .withColumns(
            {
                "weight": F.element_at("integrals", -1),
                "cap": F.col("source_size") * float(max_epochs),
            }
        )
    )
    sources = checkpoint(sources)
    source_rows = SkewAwareRows.split(
        sources.withColumn("fills_at", F.try_divide("cap", "weight")), []
    )

    # Water-filling: sources saturate in order of cap / weight. For each source, assume all preceding ones are capped
    # and the rest share the remaining budget at one rate per unit of weight. The true rate is the maximum of these.
    corpus_size, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.sum("weight")
    ).first()
    sums = {
        "full": PrecedingSum(F.when(F.col("weight") > 0, F.col("cap"))),
        "spent": PrecedingSum(F.col("weight")),
    }
    cumulative = (
        source_rows.look_back(["fills_at", "source"], **sums)
        .frame()
        .where("weight > 0")
    )
    remaining = float(corpus_size if budget is None else budget) - F.col("full")
    [rate] = cumulative.agg(
        F.max(
            remaining
            / F.greatest(F.lit(total_weight) - F.col("spent"), F.col("weight"))
        )
    ).first()
    target = F.least("cap", F.col("weight") * (rate or 0.0)).alias("target")
    plan = source_rows.look_back(
        ["source"], source_start=PrecedingSum(F.col("source_size"))
    ).frame()
    return checkpoint(
        plan.select(
            "source", "source_size", target, "weights", "integrals", "source_start"
        )
    )


def place(doc_sizes: DataFrame, plan: DataFrame, *, seed: int = 0) -> DataFrame:
    """Build the curriculum, with one row for each time a document in ``doc_sizes`` is sampled.

    ``epoch`` is the zero-based repeat index, ``progress`` is the training progress (0 to 1) at which the source's
    cumulative demand reaches the document's midpoint, and ``position`` is the total size of all preceding training
    data. Each source is shuffled using ``seed``. Documents are never split, so a source misses its target by at most
    half a document. Documents of size 0 are never sampled.
    """
    sort_keys = [
        F.col("source"),
        F.xxhash64("row_key", F.lit(seed)),
        F.col("doc_id"),
        F.col("tag"),
    ]
    rows = _join_on_source(
        with_prefix_sums(doc_sizes.where("size > 0"), sort_keys, before=F.col("size")),
        plan,
    )

    midpoint = F.col("before") - F.col("source_start") + F.col("size") / 2
    epochs = F.ceil((F.col("target") - midpoint) / F.col("source_size")).cast("int")
    sampled = rows.withColumn(
        "epoch", F.explode(F.when(epochs > 0, F.sequence(F.lit(0), epochs - 1)))
    )
    target_fraction = (midpoint + F.col("epoch") * F.col("source_size")) / F.col(
        "target"
    )
    with_progress = sampled.withColumn(
        "demand", target_fraction * F.element_at("integrals", -1)
    ).select(
        *doc_sizes.columns,
        "epoch",
        _invert_integral(F.col("demand"), F.col("weights"), F.col("integrals")).alias(
            "progress"
        )
    )
    return with_prefix_sums(
        materialize_to_scratch(with_progress, "timed-documents"),
        ["progress", "source", "tag"],
        position=F.col("size"),
    )


def summarize_document_usage(
    doc_sizes: DataFrame, plan: DataFrame, placements: DataFrame
) -> DataFrame:
    """Return each document's size, source size, source target and total sampled size, including unsampled documents."""
    usage = placements.groupBy("tag").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    return _join_on_source(doc_sizes.join(usage, "tag", "left"), plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
        "first_position",
    )


def in_training_order(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Return the full document row for each placement, range-sorted by position.

    ``docs`` must be the documents whose sizes were computed. Adds ``size``, ``epoch``, ``progress`` and ``position``,
    overwriting existing columns with those names.
    """
    payload = row_as_struct(docs.drop(*PLACEMENT_COLUMNS))
    rows = docs.select(
        F.struct("doc_id", _row_hash(docs).alias("row_key")).alias("key"),
        payload.alias("row"),
    )
    positions = placements.select(
        F.struct("doc_id", "row_key").alias("key"), *PLACEMENT_COLUMNS
    )
    # Deduplicate to avoid join fan-out: rows with the same key are identical, and each already has its own placements.
    return (
        rows.dropDuplicates(["key"])
        .join(positions, "key")
        .select("row.*", *PLACEMENT_COLUMNS)
        .orderBy("position")
    )


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns. Maps cannot be hashed directly, so they are serialized to JSON first."""
    row = row_as_struct(docs)
    return F.xxhash64(
        *[
            F.to_json(row[name]) if "map<" in dtype else row[name]
            for name, dtype in docs.dtypes
        ]
    )


def _join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(sources.withColumnRenamed("source", "planned"))
    return df.join(lookup, F.col("source").eqNullSafe(F.col("planned"))).drop("planned")


def _integrals(weights: Column) -> Column:
    """Compute the cumulative integral of a schedule at each of its points, using the trapezoidal rule."""
    steps = F.size(weights) - 1
    return F.aggregate(
        F.sequence(F.lit(1), steps),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, F.element_at(acc, -1) + (weights[i - 1] + weights[i]) / 2 / steps
        ),
    )


def _invert_integral(demand: Column, weights: Column, integrals: Column) -> Column:
    """Return the training progress at which a schedule's integral reaches ``demand``, which must be positive."""
    steps = F.size(weights) - 1
    step = (
        F.least(F.size(F.filter(integrals, lambda integral: integral < demand)), steps)
        - 1
    )
    area = (demand - integrals[step]) * steps
    start = weights[step]
    end = weights[step + 1]
    # Solve start * x + (end - start) * x^2 / 2 = area, in a form that is also valid when start == end.
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * area, F.lit(0.0)))
    return (step + F.least(F.try_divide(2 * area, start + root), F.lit(1.0))) / steps
