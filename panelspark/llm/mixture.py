"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.session import cut_lineage


def _uniform(*keys: Column) -> Column:
    """Uniform number in (0, 1) that depends only on the keys."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _poisson_steps(rate: Column) -> Column:
    """Distribution function of a Poisson variable at 0, 1, 2 ... as an array,
    as far as a double can tell it from 1."""
    last = F.ceil(rate + 9 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc, k):
        log_p = acc["log_p"] + F.log(rate / k)
        total = acc["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, source_col: str = "source", *, weights: dict[str, float] | None = None,
                 power: float = 0.5, rows_ratio: float = 1.0) -> DataFrame:
    """Mean number of copies for the documents of each source.

    A source's target share is its entry in ``weights`` (absent: 0), or, without
    weights, its number of documents to ``power``: 1 keeps the mix, 0 makes all
    sources equal. Shares are scaled to sum to 1 and the mixture to
    ``rows_ratio`` times the input's rows. Null is a source like any other.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").cast("double").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(power))
    else:
        weight = F.coalesce(F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])[F.col("source")], F.lit(0.0)) if weights else F.lit(0.0)
    weighed = cut_lineage(counts.withColumn("weight", weight), "sources")
    rows, total = weighed.agg(F.sum("n"), F.sum("weight")).first()
    rate = F.col("weight") / F.col("n") * F.lit(rows * rows_ratio / total if total else 0.0)
    return weighed.select("source", rate.alias("rate"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", *, seed: int = 17, **targets) -> DataFrame:
    """Repeat or leave out documents so that sources reach target weights.

    Each row draws its number of copies from a Poisson distribution whose mean
    is its source's rate (see :func:`source_rates`, which takes ``targets``).
    The draw inverts the distribution at a hash of seed and id, so a rerun or
    another partitioning gives the same mixture. The copies are then shuffled
    over all partitions in hash order. Returns the columns of ``docs``. Rows of
    equal id draw alike; a null id is an id like any other.
    """
    steps = cut_lineage(source_rates(docs, source_col, **targets).select(
        F.col("source").alias("__source"), _poisson_steps(F.col("rate")).alias("__steps")), "rates")
    draw = _uniform(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    copies = F.size(F.filter("__steps", lambda step: step <= F.col("__draw")))
    order = F.xxhash64(F.lit(seed + 1), F.coalesce(F.col(id_col).cast("string"), F.lit("")), "__copy")
    repeated = (docs.withColumn("__draw", draw).join(steps, F.col(source_col).eqNullSafe(F.col("__source")))
                .withColumn("__copies", copies).where("__copies > 0")
                .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))))
    return repeated.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order").select(*docs.columns)
