"""Shuffling a table uniformly into shards whose sizes are equal to within one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelearn.session import ensure_checkpoint_dir

#: Rows of a shard that are put in their final order by one task.
ROWS_PER_BUCKET = 200_000
#: Standard deviations around the mean within which counts are drawn; the chance beyond is under 1e-30.
DRAWN_DEVIATIONS = 12


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!: exact up to 20, then Stirling's series."""
    x = F.greatest(n, F.lit(21)).cast("double")
    series = (x + 0.5) * F.log(x) - x + F.lit(0.9189385332046727) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def uniform(*values: Column) -> Column:
    """A number in [0, 1) that depends on the values only."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def with_value(value: Column, result) -> Column:
    """`result` of a value that is computed once, however often the expression uses it."""
    return F.element_at(F.transform(F.array(value), result), 1)


def hypergeometric(total: Column, marked: Column, taken: Column, chance: Column) -> Column:
    """How many of `taken` rows out of `total` are among the `marked` ones; `chance` is the place in the distribution."""
    n, total_d = taken.cast("double"), F.greatest(total, F.lit(1)).cast("double")
    mean = n * marked / total_d
    deviation = F.sqrt(F.greatest(F.lit(0.0), mean * (1 - marked / total_d) * (total_d - n)
                                  / F.greatest(total_d - 1, F.lit(1.0))))
    unmarked = total - marked

    def from_range(x: Column) -> Column:
        """Adds up the chances of the possible counts from the first one on, until they reach `chance`."""
        first = F.greatest(F.lit(0), taken - unmarked, F.floor(x.mean - DRAWN_DEVIATIONS * x.deviation))
        last = F.least(taken, marked, F.ceil(x.mean + DRAWN_DEVIATIONS * x.deviation))
        return with_value(F.struct(first.alias("first"), F.greatest(first, last).alias("last")), drawn)

    def drawn(x: Column) -> Column:
        at_first = F.exp(log_factorial(marked) - log_factorial(x.first) - log_factorial(marked - x.first)
                         + log_factorial(unmarked) - log_factorial(taken - x.first)
                         - log_factorial(unmarked - taken + x.first)
                         - log_factorial(total) + log_factorial(taken) + log_factorial(total - taken))
        start = F.struct(at_first.alias("p"), chance.alias("rest"), x.first.alias("drawn"))
        return F.aggregate(F.sequence(x.first, x.last), start, step, lambda state: state.drawn)

    def step(state: Column, x: Column) -> Column:
        odds = ((marked - x).cast("double") * (taken - x)
                / ((x + 1).cast("double") * (unmarked - taken + x + 1)))
        return F.struct((state.p * odds).alias("p"), (state.rest - state.p).alias("rest"),
                        F.when(state.rest >= 0, x).otherwise(state.drawn).alias("drawn"))

    return with_value(F.struct(mean.alias("mean"), deviation.alias("deviation")), from_range)


def drawn_from_shards(room: Column, taken: Column, *key: Column) -> Column:
    """How many of `taken` rows go to each shard, if all rows with room in the shards are equally likely."""
    def step(state: Column, marked: Column) -> Column:
        drawn = hypergeometric(state.total, marked, state.rest, uniform(*key, F.size(state.counts)))
        return with_value(drawn, lambda x: F.struct(
            F.concat(state.counts, F.array(x)).alias("counts"), (state.rest - x).alias("rest"),
            (state.total - marked).alias("total")))

    start = F.struct(F.array().cast("array<bigint>").alias("counts"), taken.alias("rest"), sum_of(room).alias("total"))
    return F.aggregate(room, start, step, lambda state: state.counts)


def sum_of(counts) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)


def communication_matrix(sizes: DataFrame, room: list[int], partitions: int, seed: int) -> DataFrame:
    """How many rows of each partition go to each shard, for a uniform shuffle: (partition, counts).

    Rows of `sizes` are (partition, n). The counts of all partitions are drawn together by halving: of the room in the
    shards that a range of partitions fills, the lower half of the range draws its part, and the upper half gets the
    rest. So every sum is exact, and a level of halves is drawn in parallel.
    """
    levels = max(0, (partitions - 1).bit_length())
    spark = sizes.sparkSession
    halves = spark.range(1).select(F.lit(0).cast("long").alias("node"),
                                   F.array(*[F.lit(x).cast("long") for x in room]).alias("counts"))
    for level in range(levels):
        shift = levels - level - 1
        lower = (sizes.select(F.shiftright("partition", shift).alias("half"), "n").where("half % 2 = 0")
                 .groupBy(F.shiftright("half", 1).alias("node")).agg(F.sum("n").alias("n")))
        drawn = halves.join(lower, "node", "left").select(
            "node", "counts", drawn_from_shards(F.col("counts"), F.coalesce("n", F.lit(0).cast("long")),
                                                F.lit(seed), F.lit(level), F.col("node")).alias("taken"))
        halves = drawn.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("taken").alias("counts")),
            F.struct((F.col("node") * 2 + 1).alias("node"),
                     F.zip_with("counts", "taken", lambda a, b: a - b).alias("counts")))).alias("half")
        ).select("half.*").where(sum_of("counts") > 0)
    return halves.withColumnRenamed("node", "partition")


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 20) -> DataFrame:
    """Adds `shard` (0 to shards - 1) and `slot` (0, 1, ... within the shard): a uniform random order of all rows.

    Shards differ by one row at most, whatever the rows hold: nulls, repeated rows and frequent values make no
    difference, as no column decides where a row goes. Columns named shard or slot are replaced. An empty table stays
    empty. Rows are first put in a random order inside their partitions and checkpointed in that order; so a lost
    executor can't change what was drawn. Pass only the columns that have to travel.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    local = (rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.rand(seed).alias("at"))
             .sortWithinPartitions("at").select("row", F.monotonically_increasing_id().alias("place")).checkpoint())
    partition, index = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = local.groupBy(partition.alias("partition")).agg(F.count("*").alias("n")).checkpoint()
    total, partitions = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("partition"), F.lit(0)) + 1).first()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(sizes, room, partitions, seed).select(
        "partition", F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda i: sum_of(F.slice("counts", 1, i))).alias("ends"))
    buckets = max(1, -(-total // (shards * ROWS_PER_BUCKET)))
    order = uniform(F.lit(seed + 1), F.col("place"))
    sent = (local.withColumn("partition", partition).join(matrix, "partition")
            .select("row", "place", F.size(F.filter("ends", lambda end: end <= index)).alias("shard"),
                    order.alias("order"), F.floor(order * buckets).alias("bucket")))
    before = (sent.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", (F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias("before"))
        if buckets > 1 else None)
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("order", "place")) - 1
    placed = sent.withColumn("within", within)
    placed = placed.join(before, ["shard", "bucket"]) if before is not None else placed.withColumn("before", F.lit(0))
    return placed.select("row.*", "shard", (F.col("before") + F.col("within")).cast("long").alias("slot"))
