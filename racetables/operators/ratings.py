"""Ratings of athletes who never met: how fast each is, once each course's difficulty is allowed for.

The logarithm of a time is taken for the course's difficulty plus the athlete's own part. Least squares
over all results, with a small pull of each athlete towards the average, fixes both. With the courses
solved for, what is left is a sparse system over the graph of athletes and courses. Conjugate gradients
solve it: each step is two aggregations over the graph's edges, and its state is a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir

VALID_TIME = r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]$"
MOST_STEPS = 200


def seconds(result_time: Column) -> Column:
    """Seconds of a time like 01:02:03, NULL for anything else and for zero."""
    part = [F.substring(result_time, at, 2).try_cast("int") for at in (1, 4, 7)]
    total = part[0] * 3600 + part[1] * 60 + part[2]
    return F.when(result_time.rlike(VALID_TIME) & (total > 0), total)


def athlete_ratings(participants: DataFrame, results: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """One row for each athlete (full_name and birth_year, NULLs equal) with a valid time: ``starts``, and
    ``rating``, the factor by which the athlete's times differ from the average on the same courses. 0.9 is about ten per
    cent faster. Steps end when the error left is ``tolerance`` of that at the start."""
    spark = participants.sparkSession
    work = new_work_dir(spark, "ratings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # An athlete's smallest key stands for all of them.
    same = Window.partitionBy("full_name", "birth_year")
    people = stored(participants.select("participant_id", "full_name", "birth_year", F.min("participant_id").over(same).alias("athlete")), "people")
    timed = results.select("participant_id", "group_id", F.log(seconds(F.col("result_time"))).alias("y")).where("y IS NOT NULL")
    edges = timed.join(people, "participant_id").groupBy("athlete", "group_id").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    edges = stored(edges, "edges")

    def apart(values: DataFrame, value: str) -> DataFrame:
        """For each athlete, by how much ``value`` (of each edge) exceeds the mean of the edge's course."""
        courses = values.groupBy("group_id").agg((F.sum(value) / F.sum("n")).alias("mean"))
        return values.join(courses, "group_id").groupBy("athlete").agg(
            F.sum(F.col(value) - F.col("n") * F.col("mean")).alias("apart"), F.sum("n").alias("starts")
        )

    start = apart(edges, "y").select("athlete", "starts", F.lit(0.0).alias("x"), F.col("apart").alias("r"))
    state = stored(start.withColumn("p", F.col("r") / (F.col("starts") + 1)), "state-0")
    first = None
    for step in range(1, MOST_STEPS + 1):
        spread = edges.select("athlete", "group_id", "n").join(state.select("athlete", "p"), "athlete")
        pulled = apart(spread.withColumn("v", F.col("n") * F.col("p")), "v").select("athlete", "apart")
        moved = stored(state.join(pulled, "athlete").withColumn("q", F.col("p") + F.col("apart")).drop("apart"), f"moved-{step}")
        weight = F.col("starts") + 1
        sums = moved.agg(
            F.sum(F.col("r") * F.col("r") / weight).alias("rr"), F.sum(F.col("r") * F.col("q") / weight).alias("rq"),
            F.sum(F.col("q") * F.col("q") / weight).alias("qq"), F.sum(F.col("p") * F.col("q")).alias("pq"),
        ).first()
        first = sums.rr if first is None else first
        if not sums.rr or not sums.pq or sums.rr <= tolerance**2 * first:
            break
        length = sums.rr / sums.pq
        turn = max(0.0, sums.rr - 2 * length * sums.rq + length**2 * sums.qq) / sums.rr
        state = moved.select(
            "athlete", "starts", (F.col("x") + length * F.col("p")).alias("x"), (F.col("r") - length * F.col("q")).alias("r"),
            "p",
        ).withColumn("p", F.col("r") / weight + turn * F.col("p"))
    names = people.where("participant_id = athlete").select("athlete", "full_name", "birth_year")
    return state.join(names, "athlete").select("full_name", "birth_year", F.col("starts").cast("long").alias("starts"), F.exp("x").alias("rating"))
